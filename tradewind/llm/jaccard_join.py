"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Equal shingle sets are joined first and represented by one document. Sets that
may be similar then meet in buckets: each set has many keys, each made of
three minima of hashes of its shingles, and two sets at the threshold
share none of them in less than one of 10^9 cases. Inside a bucket, a signature tree
keeps for every node the combined token bitmaps and the sizes of its sets.
Two nodes are compared at once: if no pair between them can overlap enough, or
all their sets are connected already, the whole pair of nodes is skipped. What
remains is decided on the shingle sets themselves.

The first buckets connect most groups. Of the others, only those are looked
at that still hold sets of different components, so a large group of copies
is compared a few times, not once per key. A bucket with very many sets is
dealt into parts; a first pass connects each part with the bucket's first set,
and a later one compares all pairs of parts that are not connected yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.idfilter import IdFilter
from tradewind.llm.tables import documents
from tradewind.llm.textarrays import Words, blocks, combine, mix, signed

SHINGLE_WORDS = 5
PERCENT = 75
_ROWS = 3  # minima per key
_FIRST_KEYS = 4
_MISSED = 1e-9
_PART = 2000  # sets of one bucket that are compared in one go
_LEAF = 64
_FAN_OUT = 8
_BITMAP_WORDS = 16


def keys_per_set(percent: int) -> int:
    return math.ceil(math.log(_MISSED) / math.log(1 - (percent / 100) ** _ROWS))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, sorted distinct shingle hashes of each text)`` by block.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    for first, offsets, data in blocks(texts):
        words = Words(offsets, data)
        hashes, rows = words.shingles(size)
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        counts = np.diff(words.first)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for n in range(1, size):
            short = np.flatnonzero(counts == n)
            if len(short):
                whole = combine([words.hash[words.first[short] + i] for i in range(n)])
                for row, h in zip(short.tolist(), whole, strict=True):
                    sets[row] = np.array([h])
        yield first, sets


def _sketch(docs: DataFrame, size: int, keys: int) -> DataFrame:
    """``(doc_id, n_shingles, same, keys)``; ``same`` is equal for equal sets."""
    rng = np.random.default_rng(20240229)
    factors = rng.integers(1, 1 << 32, keys * _ROWS, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, keys * _ROWS, dtype=np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), size):
                counts = np.array([len(s) for s in sets])
                table = np.zeros((keys, len(sets)), dtype=np.uint64)
                same = np.zeros(len(sets), dtype=np.uint64)
                full = np.flatnonzero(counts)
                if len(full):
                    tokens = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                    same[full] = np.add.reduceat(mix(tokens), starts)
                    short = (tokens >> np.uint64(32)).astype(np.uint32)
                    for k in range(keys):
                        lows = [
                            np.minimum.reduceat(short * factors[i] + shifts[i], starts).astype(np.uint64)
                            for i in range(k * _ROWS, (k + 1) * _ROWS)
                        ]
                        table[k, full] = combine([np.full(len(full), k, dtype=np.uint64), *lows])
                lengths = np.where(counts > 0, keys, 0)
                flat = table.T[counts > 0].ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sets)).cast(pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(signed(same)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(signed(flat))
                        ),
                    ],
                    ["doc_id", "n_shingles", "same", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, same bigint, keys array<bigint>"
    )


class Group:
    """Sets of one bucket, with the component of each as far as it is known.

    ``keys`` are the keys of each set that come before the one of this bucket. Two
    sets that share one of them have met in its bucket and are not compared again.
    """

    def __init__(
        self, ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray], keys: np.ndarray, percent: int
    ):
        order = np.argsort([s[0] for s in sets], kind="stable")  # similar sets often share their first token
        self.ids, self.component, self.keys = ids[order], components[order].copy(), keys[order]
        self.sets = [sets[i] for i in order]
        self.size = np.array([len(s) for s in self.sets])
        self.percent = percent
        self._before = self.component.copy()

    def compare(self, i: int, j: int) -> None:
        if self.component[i] == self.component[j] or (self.keys[i] == self.keys[j]).any():
            return
        a, b = self.sets[i], self.sets[j]
        if len(a) > len(b):
            a, b = b, a
        if 100 * len(a) < self.percent * len(b):
            return
        at = np.searchsorted(b, a)
        at[at == len(b)] = 0
        shared = int(np.count_nonzero(b[at] == a))
        if 100 * shared >= self.percent * (len(a) + len(b) - shared):
            self.component[self.component == self.component[j]] = self.component[i]

    def _levels(self) -> list[dict[str, np.ndarray]]:
        """Level 0 has the sets, level 1 nodes of ``_LEAF`` sets, the others nodes of ``_FAN_OUT`` nodes."""
        bits = np.zeros((len(self.sets), _BITMAP_WORDS * 64), dtype=bool)
        for i, s in enumerate(self.sets):
            bits[i, s % np.uint32(_BITMAP_WORDS * 64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        levels = [{"any": packed, "all": packed, "low": self.size, "high": self.size}]
        while len(levels) == 1 or len(levels[-1]["low"]) > 1:
            level = levels[-1]
            at = np.arange(0, len(level["low"]), _LEAF if len(levels) == 1 else _FAN_OUT)
            levels.append(
                {
                    "any": np.bitwise_or.reduceat(level["any"], at, axis=0),
                    "all": np.bitwise_and.reduceat(level["all"], at, axis=0),
                    "low": np.minimum.reduceat(level["low"], at),
                    "high": np.maximum.reduceat(level["high"], at),
                }
            )
        return levels

    def _possible(self, level: dict[str, np.ndarray], u: slice, v: slice) -> np.ndarray:
        """Whether any set below each node of ``u`` can overlap enough with one below each node of ``v``."""
        # Bits that every set on one side has and none on the other: tokens that can't be shared.
        only_u = np.bitwise_count(level["all"][u, None] & ~level["any"][None, v]).sum(axis=2, dtype=np.int64)
        only_v = np.bitwise_count(level["all"][None, v] & ~level["any"][u, None]).sum(axis=2, dtype=np.int64)
        most = np.minimum(level["high"][u, None] - only_u, level["high"][None, v] - only_v)
        sizes = level["low"][u, None] + level["low"][None, v]
        return 100 * most >= self.percent * (sizes - most)

    def connect(self) -> list[tuple[int, int]]:
        """Connect whatever is similar enough; returns a link from each set newly connected."""
        n = len(self.sets)
        for i in range(n - 1):
            self.compare(i, i + 1)
        if 2 < n <= 4:
            for i in range(n):
                for j in range(i + 2, n):
                    self.compare(i, j)
        elif n > 4:
            self._traverse()
        return self._links()

    def _traverse(self) -> None:
        levels = self._levels()
        stack = [(len(levels) - 1, 0, 0)]
        while stack:
            height, u, v = stack.pop()
            width = _LEAF * _FAN_OUT ** (height - 1)
            left, right = self.component[u * width : (u + 1) * width], self.component[v * width : (v + 1) * width]
            if (left == left[0]).all() and (right == left[0]).all():
                continue
            step = _LEAF if height == 1 else _FAN_OUT
            possible = self._possible(
                levels[height - 1], slice(u * step, (u + 1) * step), slice(v * step, (v + 1) * step)
            )
            if height == 1:
                possible &= left[:, None] != right[None, :]
            if u == v:
                possible = np.triu(possible, k=1 if height == 1 else 0)
                if height > 1:
                    np.fill_diagonal(possible, True)
            for a, b in np.argwhere(possible).tolist():
                if height == 1:
                    self.compare(u * step + a, v * step + b)
                else:
                    stack.append((height - 1, u * step + a, v * step + b))

    def _links(self) -> list[tuple[int, int]]:
        """Ties each earlier component to the smallest one it is connected with now."""
        changed = self.component != self._before
        merged = np.isin(self.component, self.component[changed])
        links = set()
        for now in np.unique(self.component[merged]).tolist():
            parts = np.unique(self._before[self.component == now]).tolist()
            links.update((parts[0], part) for part in parts[1:])
        return sorted(links)


def _links_within(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between components with similar sets in a common bucket.

    ``members`` has ``(bucket, id, component, earlier)``, the last with the keys
    before the bucket's own. The sets are made anew from the texts of the documents
    that occur here.
    """
    wanted = IdFilter.of(members, "id")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = wanted.rows(batch, "doc_id")
            for first, sets in shingle_sets(batch.column("text"), size):
                # Half of each hash is plenty to compare two sets.
                body = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
                ids = batch.column("doc_id").slice(first, len(sets)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(body, pa.binary())], ["id", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["id", "component", "tokens", "earlier"]
        for ids, components, tokens, earlier in grouped(batches, "bucket", columns):
            ids, keep = np.unique(np.array(ids), return_index=True)
            sets = [np.frombuffer(tokens[i], dtype=np.uint32) for i in keep]
            keys = np.array(earlier, dtype=np.int64).reshape(len(earlier), -1)[keep]
            links = Group(ids, np.array(components)[keep], sets, keys, percent).connect()
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    sets = docs.select("doc_id", "text").mapInArrow(sets_of, "id bigint, tokens binary")
    return (
        members.join(sets.where("length(tokens) > 0"), "id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "id", "component", "tokens", "earlier")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def grouped(batches: Iterator[pa.RecordBatch], key: str, columns: list[str]) -> Iterator[tuple[list, ...]]:
    """Column values of each run of equal ``key`` in sorted batches; a run may span batches."""
    now, held = None, tuple([] for _ in columns)
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        values = [batch.column(c).to_pylist() for c in columns]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if now is not None and keys[lo] != now:
                yield held
                held = tuple([] for _ in columns)
            now = keys[lo]
            for own, value in zip(held, values, strict=True):
                own.extend(value[lo:hi])
    if now is not None:
        yield held


def _members(entries: DataFrame, every_pair: bool) -> DataFrame:
    """``(bucket, id, component, earlier)`` to compare, from ``(id, component, keys)``.

    Buckets of one component are left out, and of buckets with the same sets all
    but the first. A bucket of more than ``_PART`` sets is dealt into parts. Each
    part gets the bucket's first set, or meets every other part if ``every_pair``.
    """
    placed = entries.select("id", "component", F.posexplode("keys").alias("place", "key"))
    buckets = (
        placed.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("id").alias("first"),
            F.sum(F.xxhash64("id").bitwiseAND((1 << 40) - 1)).alias("who"),
            F.min("place").alias("place"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        .where("low < high")
        .groupBy("n", "first", "who")
        .agg(F.min(F.struct("place", "key")).alias("b"))
        .select(F.col("b.key").alias("key"), "first", F.ceil(F.col("n") / _PART).cast("int").alias("parts"))
    )
    dealt = placed.join(buckets, "key").withColumn("part", F.pmod(F.xxhash64("id", "key"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    if every_pair:
        tasks = F.transform(others, lambda p: F.struct(F.least(p, "part").alias("p"), F.greatest(p, "part").alias("q")))
    else:
        own = F.when(F.col("id") == F.col("first"), others).otherwise(F.array("part"))
        tasks = F.transform(own, lambda p: F.struct(p.alias("p"), p.alias("q")))
    met = dealt.select("key", "id", "component", "place", F.explode(tasks).alias("t"))
    # Few sets meet another one, so their keys join after the fact instead of being shuffled with each key.
    return met.join(entries.select("id", "keys"), "id").select(
        F.xxhash64("key", "t.p", "t.q").alias("bucket"), "id", "component", F.slice("keys", 1, F.col("place")).alias("earlier")
    )


def jaccard_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents linked by similar shingle sets.

    Two documents link when 100 times the shingles they share is at least
    ``percent`` times those of both together. The component is the smallest id
    that links lead to. Texts without words, null texts included, link with
    nothing. Rows of one id count as one document for links; a null id has no
    component. Other columns are ignored. ``doc_id`` must be a whole number.
    """
    sketch = _sketch(docs, size, keys_per_set(percent)).checkpoint()
    full = sketch.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))

    start = classes.select("id", F.col("id").alias("component"), F.slice("keys", 1, _FIRST_KEYS).alias("keys"))
    known = connected_components(
        _links_within(_members(start, every_pair=False).checkpoint(), docs, size, percent)
    ).checkpoint()
    rest = classes.join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "keys")
    # Links between components of the first pass.
    joined = connected_components(_links_within(_members(rest, every_pair=True).checkpoint(), docs, size, percent))
    merged = joined.select(F.col("id").alias("component"), F.col("component").alias("into"))
    final = known.join(merged, "component", "left").select("id", F.coalesce("into", "component").alias("component"))
    # Sets that only the second pass connected.
    final = final.unionByName(joined.join(known, "id", "left_anti"))
    named = (
        classes.select("same", "n_shingles", "id")
        .join(final, "id", "left")
        .select("same", "n_shingles", F.coalesce("component", "id").alias("component"))
    )
    return sketch.join(named, ["same", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def join_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by similar sets of five-word shingles."""
    return jaccard_components(documents(spark, source_dir))
