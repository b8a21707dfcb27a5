"""Packing of tokenized documents into sequences of a fixed number of tokens.

Token counts have at most ``capacity`` distinct values, so the packing is
planned on the histogram of lengths, whose size does not depend on the corpus,
and then applied to all documents in parallel:

1. Large lengths are dealt in descending order into groups of equal
   cardinality and rounded up to the largest of their group.
2. Configurations of these few sizes are chosen that fill a sequence as far as
   the rounded sizes allow, each used as often as its sizes last.
3. The actual documents take the places of the rounded ones.
4. Small lengths go, largest first, where they leave the least room.

The plan says where the r-th piece of each length goes; numbering the pieces
of a length is the only step that moves rows.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.tables import documents, with_position
from tradewind.llm.textarrays import blocks

CAPACITY = 4096
END_ID = 1
_SEPARATOR = "\x01"
_CACHED_WORDS = 1_200_000  # about 250 MB
_STOP = re.compile(r"[.,](?<=[^\W_][.,])(?=\s|$)")
_RANK_BITS = 45


class WordIds:
    """Token ids of texts, with the ids of words seen before kept in memory.

    Blanks only separate words for this kind of tokenizer, so the ids of a text
    are those of its words in a row. To know more words again, the text is put
    in lower case first, as the tokenizer does, and a full stop or comma is parted
    from the letter or digit before it, where the tokenizer splits as well.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}
        self._mark = self._encode(_SEPARATOR)
        if len(self._mark) != 1:
            raise ValueError("the tokenizer must give one id to a lone control character")

    def _encode(self, text: str) -> np.ndarray:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        for lo in range(0, len(words), 1000):
            part = words[lo : lo + 1000]
            ids = self._encode(f" {_SEPARATOR} ".join(part))
            cuts = np.flatnonzero(ids == self._mark[0])
            raw = ids.tobytes()
            begin = [0, *((cuts + 1) * 4).tolist()]
            end = [*(cuts * 4).tolist(), len(raw)]
            self._known.update(zip(part, [raw[a:b] for a, b in zip(begin, end)], strict=True))

    @staticmethod
    def _words(text: str) -> list[str]:
        # Special tokens keep their case; a capital sigma and letters that lower case
        # would compose with a following accent are left to the tokenizer.
        if "<|" not in text and "\u03a3" not in text:
            lower = text.lower()
            if unicodedata.is_normalized("NFC", lower):
                text = _STOP.sub(r" \g<0>", lower)
        return text.replace("\n", " ").split(" ")

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        known = self._known
        split = [self._words(t) for t in texts]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > _CACHED_WORDS:
            known.clear()
            known[""] = b""
            new = set().union(*split).difference(known)
        self._learn([s for s in new if _SEPARATOR not in s])
        for s in new:
            if _SEPARATOR in s:
                known[s] = self._encode(s).tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and cut what is longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the
    ids as little-endian 32-bit numbers. Each document ends with id 1; a null or
    empty text is that id alone. ``tokenizer_path`` must be readable on every
    executor.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()
    width = capacity * 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(tokenizer_path)
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for lo, offsets, _ in blocks(texts):
                hi, rows = lo + len(offsets) - 1, []
                for i, ids in enumerate(encode([t or "" for t in texts[lo:hi].to_pylist()]), lo):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), width)):
                        part = ids[at : at + width]
                        rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
                index, piece, start, length, crc, body = zip(*rows, strict=True)
                columns = [
                    doc_ids.take(pa.array(index)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(body, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class _Run:
    """``count`` sequences of equal make-up: for each item its length and the rank of its first piece."""

    __slots__ = ("count", "items", "room")

    def __init__(self, count: int, items: list[tuple[int, int]], room: int):
        self.count, self.items, self.room = count, items, room

    def split(self, count: int) -> _Run:
        """Take ``count`` sequences off the front."""
        front = _Run(count, list(self.items), self.room)
        self.items = [(length, rank + count) for length, rank in self.items]
        self.count -= count
        return front


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each rounded size fill one sequence best; the largest size left is always in."""
    first = next(i for i, n in enumerate(left) if n)
    reach, layers = 1 << sizes[first], []
    mask = (1 << (capacity + 1)) - 1
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == first), (capacity - sizes[first]) // size)):
            layers.append((i, reach))
            reach |= (reach << size) & mask
    at, chosen = reach.bit_length() - 1, [0] * len(sizes)
    for i, before in reversed(layers):
        if not before >> at & 1:
            chosen[i] += 1
            at -= sizes[i]
    chosen[first] += 1
    return chosen


def _place_large(counts: Mapping[int, int], capacity: int, groups: int) -> list[_Run]:
    lengths = sorted(counts, reverse=True)
    share = max(1, -(-sum(counts.values()) // groups))
    # Members of each group in descending order: [length, next rank, how many].
    members: list[list[list[int]]] = [[]]
    room = share
    for length in lengths:
        rank, n = 0, counts[length]
        while n:
            if not room:
                members.append([])
                room = share
            take = min(n, room)
            members[-1].append([length, rank, take])
            rank, n, room = rank + take, n - take, room - take
    sizes = [group[0][0] for group in members]
    left = [sum(m[2] for m in group) for group in members]

    runs = []
    while any(left):
        chosen = _fullest(sizes, left, capacity)
        times = min(left[i] // k for i, k in enumerate(chosen) if k)
        slots: list[list[list[int]]] = []
        for i, k in enumerate(chosen):
            left[i] -= k * times
            for _ in range(k):
                slot, need = [], times
                while need:
                    member = members[i][0]
                    take = min(need, member[2])
                    slot.append([member[0], member[1], take])
                    member[1], member[2], need = member[1] + take, member[2] - take, need - take
                    if not member[2]:
                        members[i].pop(0)
                slots.append(slot)
        while slots[0]:
            count = min(slot[0][2] for slot in slots)
            items = [(slot[0][0], slot[0][1]) for slot in slots]
            runs.append(_Run(count, items, capacity - sum(length for length, _ in items)))
            for slot in slots:
                slot[0][1], slot[0][2] = slot[0][1] + count, slot[0][2] - count
                if not slot[0][2]:
                    slot.pop(0)
    return runs


def _fit_small(runs: list[_Run], counts: Mapping[int, int], capacity: int) -> list[_Run]:
    by_room: list[list[_Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        by_room[run.room].append(run)
    rooms = sorted({run.room for run in runs})

    def put(run: _Run) -> None:
        if not by_room[run.room]:
            bisect.insort(rooms, run.room)
        by_room[run.room].append(run)

    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                put(_Run(-(-n // (capacity // length)), [], capacity))
                continue
            room = rooms[at]
            run = by_room[room].pop()
            if run.count > n:
                front = run.split(n)
                by_room[room].append(run)
                run = front
            if not by_room[room]:
                rooms.pop(at)
            run.items.append((length, rank))
            run.room -= length
            rank, n = rank + run.count, n - run.count
            put(run)
    return [run for runs in by_room for run in runs]


def plan_packing(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as few sequences as the method finds.

    Each row ``(length, rank, count, sequence, offset)`` puts the pieces of one
    length from ``rank`` on into ``count`` sequences in a row, all at ``offset``.
    What counts as large and how many groups there are is tried out, since a
    plan takes a fraction of a second whatever the size of the corpus.
    """
    plans = []
    for parts in (2, 4, 8):
        large = {length: n for length, n in counts.items() if length * parts > capacity and n}
        small = {length: n for length, n in counts.items() if length * parts <= capacity and n}
        for groups in (32, 128):
            plans.append(_fit_small(_place_large(large, capacity, groups) if large else [], small, capacity))
    runs = min(plans, key=lambda runs: sum(run.count for run in runs))
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length, rank in run.items:
            rows.append((length, rank, run.count, sequence, offset))
            offset += length
        sequence += run.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is checkpointed, as it is read for the histogram and again to be
    placed. Repeated rows are packed like others; an empty table stays empty.
    """
    pieces = pieces.checkpoint()
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    begins = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            row = np.searchsorted(begins, (batch.column("length").to_numpy() << _RANK_BITS) + rank, side="right") - 1
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "_rank"]
            names = [name for name in batch.schema.names if name != "_rank"]
            sequence = plan[row, 3] + rank - plan[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(plan[row, 4])], [*names, "sequence_id", "offset"]
            )

    ranked = with_position(pieces, ["length"], ["doc_id", "piece"], "_rank", chunks=32)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(place, f"{kept}, sequence_id bigint, offset bigint")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids)`` from packed pieces that kept their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id",
        F.expr("aggregate(p, X'', (whole, x) -> whole || x.ids)").alias("ids"),
        F.col("p.doc_id").alias("doc_ids"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    With ``keep_ids``, each piece has its token ids, and ``assemble_sequences`` joins them.
    """
    placed = pack_pieces(token_pieces(docs, tokenizer_path or default_tokenizer(), capacity, keep_ids), capacity)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(*columns, *["ids"] * keep_ids)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(documents(spark, source_dir))
