"""Groups of spelling variants: words one edit apart, each led to its most frequent form.

Words of a vocabulary are compared while going through them in sorted order.
Neighbours in that order share beginnings, so a row of the edit-distance table
computed for a shared beginning serves all words that have it. Only a band of
three cells of a row matters, and where it exceeds one edit, the whole range of
words with that beginning is skipped.

An edit lies in one half of a word and leaves the other half as it is. So words
meet only those of about their length with the same first or last half, which
spreads a vocabulary of any size over many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LETTERS = 6
LEAST_USES = 5
LEAST_RATIO = 5  # how many times as frequent a word's form must be

_COUNTED = 200_000  # distinct words counted before they are passed on
_BLOCK = 1 << 21  # letters compared in one go
_QUERIES = 1 << 14  # words that go through their groups at once
_FAR = 2


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n)`` of runs of at least ``letters`` letters from A to ÿ; A to Z are lower-cased."""
    run = f"[a-zÀ-ÿ]{{{letters},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, find = Counter(), re.compile(run).findall

        def found() -> pa.RecordBatch:
            columns = [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
            words.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    # Bytes know no other capitals than A to Z.
                    words.update(find(text.as_py().encode().lower().decode()))
                    if len(words) > _COUNTED:
                        yield found()
        yield found()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each text as a row of numbers from column 1, zeros around them, and each text's length."""
    size = np.array([len(t) for t in texts], dtype=np.int64)
    table = np.zeros((len(texts), size.max(initial=0) + 3), dtype=np.uint8)
    inside = (np.arange(table.shape[1]) > 0) & (np.arange(table.shape[1]) <= size[:, None])
    table[inside] = np.frombuffer("".join(texts).encode("latin-1"), dtype=np.uint8)
    return table, size


def shared_starts(group: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How many letters each row shares with the one before; -1 at the start of a group and after the last row."""
    same = np.logical_and.accumulate(table[1:, 1:] == table[:-1, 1:], axis=1).sum(axis=1)
    same[group[1:] != group[:-1]] = -1
    return np.concatenate([[-1], same, [-1]])


def near_pairs(shared: np.ndarray, table: np.ndarray, size: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, other)`` of the rows of a query's group whose letters differ from its own by one edit.

    Rows are sorted by group, then by letters, and no two of a group are equal.
    All queries go through their groups at once. A state is a range of rows that
    share their first letters, a query, and three cells of the table's row there.
    """
    n = len(size)
    starts = np.flatnonzero(shared < 0)
    at = np.searchsorted(starts, queries, side="right")
    q, low, high = queries, starts[at - 1], starts[at]
    before, here, after = (np.full(len(q), d, dtype=np.int8) for d in (_FAR, 0, 1))
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    depth = 0
    while len(q):
        # The first row of a range may end here; the others go on.
        ends, rest = size[low] == depth, size[q] - depth
        hit = ends & (np.select([rest == -1, rest == 0, rest == 1], [before, here, after], _FAR) == 1)
        found.append((q[hit], low[hit]))
        low = low + ends
        live = low < high
        q, low, high, before, here, after = (x[live] for x in (q, low, high, before, here, after))

        # Cut each range where the next letter changes.
        cuts = np.flatnonzero(shared <= depth)
        first = np.searchsorted(cuts, low, side="right")
        parts = np.searchsorted(cuts, high, side="left") - first + 1
        owner = np.repeat(np.arange(len(q)), parts)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = first[owner] + step
        low, high = np.where(step == 0, low[owner], cuts[at - 1]), np.where(step == parts[owner] - 1, high[owner], cuts[at])
        q, before, here, after = q[owner], before[owner], here[owner], after[owner]

        # The next row of the table, within one edit of the diagonal.
        depth += 1
        letter = table[low, depth]
        miss = [letter != table[q, np.minimum(depth + k, table.shape[1] - 1)] for k in (-1, 0, 1)]
        before = np.minimum(before + miss[0], here + 1)
        here = np.minimum(np.minimum(here + miss[1], after + 1), before + 1)
        after = np.minimum(after + miss[2], here + 1)
        live = np.minimum(np.minimum(before, here), after) <= 1
        q, low, high, before, here, after = (x[live] for x in (q, low, high, before, here, after))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that end with a group, and a number for each row's group."""
    waiting: list[pa.RecordBatch] = []
    letters = 0

    def numbered(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table), dtype=bool)
        for key in keys:
            column = table.column(key).combine_chunks()
            change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.cumsum(change)

    for batch in batches:
        waiting.append(batch)
        letters += len(batch) * max(1, pc.max(batch.column("size")).as_py() or 1)
        if letters > _BLOCK:
            table = pa.Table.from_batches(waiting)
            group = numbered(table)
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield table[:last], group[:last]
            waiting = table[last:].combine_chunks().to_batches()
            letters = 0
    if waiting and len(table := pa.Table.from_batches(waiting)):
        yield table, numbered(table)


def _neighbours(words: DataFrame, letters: int) -> DataFrame:
    """``(word, near, best)``: how many near words each word has, and the most frequent, as ``(-n, word)``."""
    length = F.char_length("word")

    def half(size, last: bool):
        first = F.floor(size / 2).cast("int")
        shared = F.right("word", size - first) if last else F.left("word", first)
        rest = F.reverse(F.left("word", length - size + first)) if last else F.right("word", length - first)
        return F.struct(size.alias("size"), F.lit(last).alias("last"), shared.alias("shared"), rest.alias("rest"))

    keys = F.array(*[half(length - longer, last) for longer in (0, 1) for last in (False, True)])
    dealt = (
        words.select("word", "n", F.explode(keys).alias("k"))
        .select("k.*", "word", "n")
        .where(F.col("size") >= letters)
        .repartition("size", "last", "shared")
        .sortWithinPartitions("size", "last", "shared", "rest")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, group in _whole_groups(batches, ["size", "last", "shared"]):
            table, size = _letters(block.column("rest").to_pylist())
            shared = shared_starts(group, table)
            # Words of the key's own length meet each other and longer ones; the longer ones have their own key.
            least = block.column("size").to_numpy()
            last = block.column("last").to_numpy()
            longer = size > np.where(last, least // 2, least - least // 2)
            word, n = block.column("word").combine_chunks(), block.column("n").to_numpy()
            rank = np.empty(len(word), dtype=np.int64)
            rank[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
            alone = (shared[:-1] < 0) & (shared[1:] < 0)
            everyone = np.flatnonzero(~alone)
            for lo in range(0, len(everyone), _QUERIES):
                q, other = near_pairs(shared, table, size, everyone[lo : lo + _QUERIES])
                keep = ~(longer[q] & longer[other])
                # A letter put between the halves leaves both as they are; the first half's key counts.
                between = np.flatnonzero(last[q] & (longer[q] != longer[other]))
                long, short = np.where(longer[q], q, other)[between], np.where(longer[q], other, q)[between]
                keep[between] &= (table[long, 2:] != table[short, 1:-1]).any(axis=1)
                q, other = q[keep], other[keep]
                order = np.lexsort((rank[other], -n[other], q))
                q, other = q[order], other[order]
                q, at, count = np.unique(q, return_index=True, return_counts=True)
                best = other[at]
                columns = [word.take(pa.array(q)), pa.array(count), pa.array(-n[best]), word.take(pa.array(best))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "near", "less", "other"])

    return (
        dealt.mapInArrow(compare, "word string, near bigint, less bigint, other string")
        .groupBy("word")
        .agg(F.sum("near").alias("near"), F.min(F.struct("less", "other")).alias("best"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each ``(word, form)``: where following forms ends.

    Each step doubles how far a word has come. Forms grow in frequency by a factor,
    so a handful of steps is enough for any corpus.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(
    docs: DataFrame, letters: int = LEAST_LETTERS, uses: int = LEAST_USES, ratio: int = LEAST_RATIO
) -> DataFrame:
    """One row per word of ``text`` with at least ``letters`` letters and ``uses`` uses.

    ``n_near`` counts the other such words that differ by one letter inserted,
    deleted or replaced. ``form`` is the most frequent of them (of several the
    first in the order of code points), if it is at least ``ratio`` times as
    frequent as the word, with its uses ``form_n``. ``root`` is where following
    forms ends, the word itself without one. Null and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    words = count_words(docs, letters).where(F.col("n") >= uses).checkpoint()
    best = words.join(_neighbours(words, letters), "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).alias("n_near"), F.col("best.other").alias("other"), (-F.col("best.less")).alias("other_n")
    )
    led = F.col("other_n") >= ratio * F.col("n")
    found = best.select(
        "word", "n", "n_near", F.when(led, F.col("other")).alias("form"), F.when(led, F.col("other_n")).alias("form_n")
    ).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
