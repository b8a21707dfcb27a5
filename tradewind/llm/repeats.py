"""Removal of long byte strings that occur more than once in a corpus.

A sorted list of every suffix of a corpus would show its repeats side by side,
but can't be held. Two facts make a sparse one enough. First, each string of
``length`` bytes owns an anchor, the ``_SEED`` bytes inside it with the lowest
hash, and equal strings own equal anchors at the same place. So only the
suffixes that start at anchors are sorted, and only among equal anchors.
Second, an anchor that occurs once has no repeat around it, and one whose whole
surroundings occur twice is repeated as a whole. Neither needs sorting.

For the rest, the edges of repeats, an enhanced suffix array is built per
anchor: suffixes in order with the common prefix of neighbours. A stack scan
turns it into the tree of common-prefix intervals. The members of an interval
share its prefix to the right; how far two of them also agree to the left
tells which strings are repeated. All members are taken, not only neighbours.

An anchor in very many different surroundings, such as a line that is common to a
third of all documents, is no group for one task. Its strings are grouped again
by longer parts of them, until every group is small or holds equal strings only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.idfilter import IdFilter
from tradewind.llm.jaccard_join import grouped
from tradewind.llm.tables import documents, text_or_empty
from tradewind.llm.textarrays import Prefix, blocks, mix, signed, small

LENGTH = 400
_SEED = 128
_SORTED_TOGETHER = 1500  # surroundings sorted in one task; larger groups are split by more of their bytes
_CELLS = 8  # parts that a surrounding is split into each time
_FOUND = "seed bigint, around bigint, row bigint, at bigint, low bigint, high bigint"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(offsets: np.ndarray, data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of a block: the text's ``row``, position ``at``, and the strings ``low`` to ``high`` that own it.

    Positions are starts, counted within the text. ``seed`` is the hash of the
    anchor's bytes, ``around`` that of all bytes of its strings.
    """
    prefix = Prefix(data)
    seeds = prefix.windows(_SEED)
    place = np.arange(len(seeds), dtype=np.uint64)
    # The upper half of the hash decides, then the earlier position.
    best = _lowest((seeds & np.uint64(0xFFFFFFFF00000000)) | place, length - _SEED + 1)
    lengths = np.diff(offsets)
    strings = np.maximum(lengths - length + 1, 0)
    row = np.repeat(np.arange(len(lengths)), strings)
    start = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings) + offsets[:-1][row]
    at = (best[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.ones(len(row), dtype=bool)
    first[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    lo = np.flatnonzero(first)
    hi = np.append(lo[1:], len(row)) - 1 if len(lo) else lo
    row, at, low, high = row[lo], at[lo], start[lo], start[hi]
    base = offsets[:-1][row]
    return {
        "row": row,
        "seed": seeds[at],
        "around": prefix.substrings(low, high + length),
        "at": at - base,
        "low": low - base,
        "high": high - base,
    }


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(prefix length, first, last)`` of a suffix array, smaller ones first.

    ``shared[i]`` is the common prefix of suffixes ``i`` and ``i + 1``.
    """
    stack: list[tuple[int, int]] = []
    for i, size in enumerate([*shared, -1]):
        first = i
        while stack and stack[-1][0] > size:
            length, first = stack.pop()
            yield length, first, i
        if size >= 0 and (not stack or stack[-1][0] < size):
            stack.append((size, first))


def repeated_strings(left: list[bytes], right: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each surrounding of an anchor, which of its strings occur in another one.

    ``left`` and ``right`` hold the bytes before the anchor, last byte first, and
    from the anchor on. A string is named by how many bytes before the anchor it
    starts; the result lists ranges of them, both ends included.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    shared = [common_prefix(right[a], right[b]) for a, b in zip(order[:-1], order[1:], strict=True)]
    rank = {x: i for i, x in enumerate(sorted(range(len(left)), key=left.__getitem__))}
    found: list[list[tuple[int, int]]] = [[] for _ in right]
    for size, first, last in prefix_intervals(shared):
        members = sorted(order[first : last + 1], key=rank.__getitem__)
        agree = [common_prefix(left[a], left[b]) for a, b in zip(members[:-1], members[1:], strict=True)]
        # Where every member is preceded by the same bytes, the interval extends to the left as a whole.
        for x, before, after in zip(members, [0, *agree], [*agree, 0], strict=True):
            near, far = max(0, length - size), max(before, after)
            if near <= far and not any(a <= near and far <= b for a, b in found[x][-1:]):
                found[x].append((near, far))
    return found


def _edges(surroundings: DataFrame, length: int) -> DataFrame:
    """Repeated spans ``(row, start, end)`` around anchors with different surroundings."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["row", "at", "low", "high", "copies", "body"]
        for rows, at, low, high, copies, body in grouped(batches, "seed", columns):
            left = [b[: a - lo][::-1] for b, a, lo in zip(body, at, low, strict=True)]
            right = [b[a - lo :] for b, a, lo in zip(body, at, low, strict=True)]
            spans = []
            for i, ranges in enumerate(repeated_strings(left, right, length)):
                if copies[i] > 1:
                    continue  # repeated as a whole
                for near, far in ranges:
                    near, far = max(near, at[i] - high[i]), min(far, at[i] - low[i])
                    if near <= far:
                        spans.append((rows[i], at[i] - far, at[i] - near + length))
            if spans:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*spans, strict=True)], ["row", "start", "end"]
                )

    return (
        surroundings.repartition("seed").sortWithinPartitions("seed").mapInArrow(sort, "row bigint, start bigint, end bigint")
    )


def _split(surroundings: DataFrame, length: int, width: int) -> DataFrame:
    """Smaller groups for anchors with many surroundings, in the columns that ``find`` returns.

    The strings of a surrounding are dealt into cells by how far before the anchor
    they start, ``width`` to a cell. All strings of a cell share a core, the bytes
    that each of them covers, and the core becomes the new ``seed``. Equal strings lie
    in the same cell and have equal cores, so they still meet.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["seed", "around", "row", "at", "low", "high"]
        for batch in batches:
            parts = []
            for row, at, low, high, body in zip(*[batch.column(c).to_pylist() for c in (*names[2:], "body")], strict=True):
                prefix = Prefix(np.frombuffer(body, dtype=np.uint8))
                cell = np.arange((at - high) // width, (at - low) // width + 1)
                core = at - low - cell * width
                seed = prefix.substrings(core, core + length - width + 1) ^ mix(cell.astype(np.uint64))
                start = np.maximum(core - width + 1, 0)
                last = np.minimum(core, high - low)
                around = prefix.substrings(start, last + length)
                same = np.ones_like(cell)
                parts.append([signed(seed), signed(around), row * same, at * same, start + low, last + low])
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names)

    return surroundings.mapInArrow(cells, _FOUND)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(row, spans)``: bytes covered by strings of ``length`` bytes that start at two places or more.

    ``texts`` has ``row``, a bigint that is equal only for equal texts, and ``text``.
    """
    if length < 2 * _SEED:
        raise ValueError(f"length must be at least {2 * _SEED}")

    def find(wanted: IdFilter | None):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column("row").to_numpy()
                for first, offsets, data in blocks(batch.column("text")):
                    found = anchors(offsets, data, length)
                    if wanted is None:
                        yield pa.RecordBatch.from_arrays([pa.array(signed(found["seed"]))], ["seed"])
                        continue
                    keep = wanted.may_hold(signed(found["seed"]))
                    found = {k: v[keep] for k, v in found.items()}
                    names = ["seed", "around", "row", "at", "low", "high"]
                    found |= {"row": rows[first + found["row"]], "seed": signed(found["seed"]), "around": signed(found["around"])}
                    yield pa.RecordBatch.from_arrays([pa.array(found[name]) for name in names], names)

        return work

    once = texts.mapInArrow(find(None), "seed bigint")
    repeated = once.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed").checkpoint()
    found = texts.mapInArrow(find(IdFilter.of(repeated, "seed")), _FOUND).join(repeated, "seed").checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["seed", "copies", "kinds", "at", "low", "high"]
        for batch in small(batches):
            for row, text, places in zip(*[batch.column(c).to_pylist() for c in ("row", "text", "places")], strict=True):
                raw = text.encode()
                columns = [pa.array([p[name] for p in places], pa.int64()) for name in names]
                body = pa.array([raw[p["low"] : p["high"] + length] for p in places], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([row] * len(places), pa.int64()), body], [*names, "row", "body"]
                )

    width, spans = length - _SEED + 1, []
    while True:
        kinds = found.groupBy("seed", "around").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "at", "low", "high")).alias("one")
        )
        whole = found.join(kinds.where("copies > 1").select("seed", "around"), ["seed", "around"])
        spans.append(whole.select("row", F.col("low").alias("start"), (F.col("high") + length).alias("end")))

        # Anchors with different surroundings: one example of each is cut from its text.
        mixed = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        examples = kinds.join(mixed, "seed").select("seed", "copies", "kinds", "one.*").checkpoint()
        places = examples.groupBy("row").agg(
            F.collect_list(F.struct("seed", "copies", "kinds", "at", "low", "high")).alias("places")
        )
        bodies = (
            _texts_of(texts, places)
            .join(places, "row")
            .mapInArrow(cut, "seed bigint, copies bigint, kinds bigint, at bigint, low bigint, high bigint, row bigint, body binary")
        )
        large = F.col("kinds") > _SORTED_TOGETHER
        spans.append(_edges(bodies.where(~large), length))
        if examples.where(large).isEmpty():
            break
        # With one string to a cell, a group holds equal strings only; so this ends.
        width = -(-width // _CELLS)
        found = _split(bodies.where(large), length, width).checkpoint()
    return reduce(DataFrame.unionByName, spans).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _texts_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """One text for each ``row`` that may be in ``rows``."""
    return IdFilter.of(rows, "row").part(texts, "row").dropDuplicates(["row"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` after removing repeated strings.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in
    the same text or another. Matches are judged on the texts as they come and never
    cross from one into the next. Null texts are empty. Repeated rows repeat each
    other. Other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    keyed = texts.select("doc_id", F.xxhash64("text", F.lit(length)).alias("row"), "text")
    spans = repeated_spans(keyed.select("row", "text"), length).checkpoint()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw, parts, end, n = text.encode(), [], 0, 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    if span["start"] > end or not n:
                        parts.append(raw[end : span["start"]])
                        n += 1
                    end = max(end, span["end"])
                parts.append(raw[end:])
                kept.append(b"".join(parts))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["row", "n_removed", "n_spans", "kept"],
            )

    changed = (
        _texts_of(keyed.select("row", "text"), spans)
        .join(spans, "row")
        .mapInArrow(remove, "row bigint, n_removed bigint, n_spans bigint, kept binary")
        .select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("changed"))
    )
    body = F.encode("text", "UTF-8")
    whole = keyed.select("doc_id", "row", F.octet_length(body).cast("bigint").alias("n_bytes"), F.sha2(body, 256).alias("same"))
    return whole.join(changed, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("changed", "same").alias("kept_sha256"),
    )


def clean_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs twice in the documents."""
    return remove_repeats(documents(spark, source_dir))
