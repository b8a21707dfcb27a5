"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into short passages: at line breaks and after words whose hash
says so, so that an edit moves only the cuts next to it. Each passage's digest
is added to three cells of a sketch; a cell keeps a count, the sum of digests
and the sum of their checks. Subtracting the sketches of two texts cancels all
passages they share. A cell left with one digest reveals it, which empties
others in turn (peeling). Where cells remain, there were more differences than
the sketch can hold, and a larger one is tried.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.textarrays import Words, blocks, combine, mix, utf8

CELLS = 24
_HASHES = 3
_GROUP_BYTES = 1 << 20  # of text compared in one go


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(digest, text index)`` of the distinct passages of each text, ordered by text."""
    digests, rows = [], []
    for first, offsets, data in blocks(pa.array(texts, pa.large_string())):
        words = Words(offsets, data)
        if not len(words.hash):
            continue
        lines = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.start]
        last = np.ones(len(words.hash), dtype=bool)
        last[:-1] = (words.row[1:] != words.row[:-1]) | (lines[1:] != lines[:-1]) | (words.hash[:-1] % 4 == 0)
        ends = np.flatnonzero(last)
        begins = np.concatenate([[0], ends[:-1] + 1])
        digest = words.prefix.substrings(words.start[begins], words.end[ends])
        row = words.row[ends] + first
        order = np.lexsort((digest, row))
        digest, row = digest[order], row[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (digest[1:] != digest[:-1]) | (row[1:] != row[:-1])
        digests.append(digest[new])
        rows.append(row[new])
    if not rows:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(digests), np.concatenate(rows)


class Sketches:
    """One sketch of ``cells`` cells for each of ``n`` texts, side by side in flat arrays."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, dtype=np.int64)
        self.total = np.zeros(n * cells, dtype=np.uint64)
        self.check = np.zeros(n * cells, dtype=np.uint64)

    def places(self, digest: np.ndarray, row: np.ndarray) -> np.ndarray:
        part = self.cells // _HASHES
        return np.concatenate(
            [row * self.cells + k * part + (digest >> np.uint64(20 * k)) % np.uint64(part) for k in range(_HASHES)]
        ).astype(np.int64)

    def add(self, digest: np.ndarray, row: np.ndarray, sign: np.ndarray | int = 1) -> np.ndarray:
        """Add (or with ``sign`` -1 take out) digests; returns the cells touched."""
        at = self.places(digest, row)
        sign = np.broadcast_to(np.asarray(sign, dtype=np.int64), digest.shape)
        factor = sign.view(np.uint64) if sign.flags.c_contiguous else sign.astype(np.uint64)
        np.add.at(self.count, at, np.tile(sign, _HASHES))
        np.add.at(self.total, at, np.tile(digest * factor, _HASHES))
        np.add.at(self.check, at, np.tile(mix(digest) * factor, _HASHES))
        return at

    def __sub__(self, other: Sketches) -> Sketches:
        out = Sketches(self.n, self.cells)
        out.count = self.count - other.count
        out.total = self.total - other.total
        out.check = self.check - other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the sketches as far as possible.

        Returns the digests found, their text's index, +1 or -1 for the side they
        come from, and for each text whether everything was found.
        """
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        cells = np.flatnonzero(self.count)
        while len(cells):
            cells = cells[np.abs(self.count[cells]) == 1]
            sign = self.count[cells]
            digest = self.total[cells] * sign.astype(np.uint64)
            pure = self.check[cells] == mix(digest) * sign.astype(np.uint64)
            digest, row, sign = digest[pure], cells[pure] // self.cells, sign[pure]
            _, one = np.unique(combine([digest, row.astype(np.uint64)]), return_index=True)
            if not len(one):
                break
            digest, row, sign = digest[one], row[one], sign[one]
            found.append((digest, row, sign))
            cells = np.unique(self.add(digest, row, -sign))
        clean = ~((self.count != 0) | (self.total != 0)).reshape(self.n, self.cells).any(axis=1)
        digest, row, sign = (
            (np.concatenate(x) for x in zip(*found, strict=True))
            if found
            else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        )
        return digest, row, sign, clean

    def encoded(self, row: int, passages_held: int) -> str:
        part = slice(row * self.cells, (row + 1) * self.cells)
        raw = b"".join(x[part].astype("<i8").tobytes() for x in (self.count, self.total.view(np.int64), self.check.view(np.int64)))
        return f"{passages_held}:" + base64.b64encode(raw).decode()

    @classmethod
    def decoded(cls, fingerprint: str) -> Sketches:
        """The sketch of one stored fingerprint."""
        raw = np.frombuffer(base64.b64decode(fingerprint.split(":")[1]), dtype="<i8").reshape(3, -1)
        out = cls(1, raw.shape[1])
        out.count, out.total, out.check = raw[0].copy(), raw[1].copy().view(np.uint64), raw[2].copy().view(np.uint64)
        return out


def stored_difference(left: str, right: str) -> tuple[list[int], list[int]] | None:
    """Digests of the passages that only one of two stored fingerprints has; none if there are too many to tell.

    The texts can then be compared by ``likeness``, which takes larger sketches.
    """
    digest, _, side, clean = (Sketches.decoded(left) - Sketches.decoded(right)).peel()
    return (digest[side == 1].tolist(), digest[side == -1].tolist()) if clean[0] else None


def _starts(row: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(row, np.arange(n + 1))


def _pick(digest: np.ndarray, starts: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the chosen texts, numbered by their place in ``texts``."""
    sizes = starts[texts + 1] - starts[texts]
    row = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return digest[starts[texts][row] + inside], row


def likeness(digest: np.ndarray, row: np.ndarray, n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of passages that two texts have in common, for each pair of text numbers.

    Twice the shared passages over all passages of both; 1 for two texts without words.
    """
    starts = _starts(row, n)
    held = np.diff(starts)
    both = held[left] + held[right]
    differ = np.zeros(len(left), dtype=np.int64)
    open_pairs, cells = np.arange(len(left)), CELLS
    while len(open_pairs):
        a, b = Sketches(len(open_pairs), cells), Sketches(len(open_pairs), cells)
        a.add(*_pick(digest, starts, left[open_pairs]))
        b.add(*_pick(digest, starts, right[open_pairs]))
        _, at, _, clean = (a - b).peel()
        differ[open_pairs[clean]] = np.bincount(at, minlength=len(open_pairs))[clean]
        open_pairs, cells = open_pairs[~clean], cells * 4
    return np.where(both > 0, 1 - differ / np.maximum(both, 1), 1.0)


def compare_versions(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replace text columns by their fingerprints and add how alike they are.

    ``near_<other>`` is the likeness of ``text`` to each of ``others``, from 0 to 1. Null
    texts are empty, and two texts without words are alike. Other columns stay as
    they are, unless they have the name of a new one.
    """
    texts = [text, *others]
    nears = [f"near_{other}" for other in others]
    kept = [c for c in rows.columns if c not in texts and c not in nears]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = len(batch)
        digest, row = passages([t or "" for c in texts for t in batch.column(c).to_pylist()])
        total = len(texts) * n
        base = Sketches(total, CELLS)
        base.add(digest, row)
        held = np.bincount(row, minlength=total).tolist()
        near = likeness(digest, row, total, np.tile(np.arange(n), len(others)), np.arange(n, total))
        columns = [batch.column(c) for c in kept]
        columns += [pa.array([base.encoded(i, held[i]) for i in range(k * n, (k + 1) * n)], pa.string()) for k in range(len(texts))]
        columns += [pa.array(near[k * n : (k + 1) * n], pa.float64()) for k in range(len(others))]
        return pa.RecordBatch.from_arrays(columns, [*kept, *texts, *nears])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(sum(np.diff(utf8(batch.column(c))[0]) for c in texts))
            lo = 0
            while lo < len(batch):
                start = size[lo - 1] if lo else 0
                hi = max(lo + 1, int(np.searchsorted(size, start + _GROUP_BYTES, side="right")))
                yield work(batch.slice(lo, hi - lo))
                lo = hi

    given = rows.select(*kept, *texts)
    schema = given
    for name in nears:
        schema = schema.withColumn(name, F.lit(0.0))
    return given.mapInArrow(compare, schema.schema)
