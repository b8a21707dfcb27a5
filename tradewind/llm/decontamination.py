"""Benchmark items that leaked into a corpus, copied, edited or paraphrased.

Any three words in a row of an item are a seed, and so are two pairs of words with
one word changed, added or missing between them: a document that holds one is a
suspect, however many others hold it, too. The scan cuts a passage around every
seed, long enough for the longest item. Short items would turn up edited by chance,
so they count only as a whole, and the shortest only as a line of their own. Passages meet the items of their seeds
in a join, and a Smith-Waterman alignment of the words, which allows changed,
missing and additional ones, gives the score. Most passages that share only a
common phrase with an item lack too many of its words to reach the least score,
and need no alignment.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.idfilter import IdFilter
from tradewind.llm.tables import documents
from tradewind.llm.textarrays import Words, blocks, combine, signed

# Places of a seed's words, counted from its first. Two words around a gap equal four in a row if the gap was added.
SEEDS = ((0, 1, 2), (0, 1, 2, 3), (0, 1, 3, 4))
LEAST_SCORE = 0.5
LEAST_WORDS = 8  # items with fewer words must be there word by word
LINE_WORDS = 3  # items with so many words or fewer must fill a line
_LINE = np.uint64(0x5DEECE66D)
_MATCH, _MISMATCH, _GAP = 2.0, -1.0, -1.0


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its share of the item's highest possible score, and where it ends in the passage.

    One row per word of the item; gaps inside a row come from a running maximum.
    """
    n = len(passage)
    slope = np.arange(n + 1) * -_GAP
    row, best, end = np.zeros(n + 1), 0.0, 0
    for word in item:
        across = np.zeros(n + 1)
        across[1:] = row[:-1] + np.where(passage == word, _MATCH, _MISMATCH)
        row = np.maximum(np.maximum(across, row + _GAP), 0.0)
        row = np.maximum.accumulate(row + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / (_MATCH * max(len(item), 1)), end


def _seeds(words: Words, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of the words at these places from every word on, within one text."""
    count = max(len(words.hash) - places[-1], 0)
    start = np.flatnonzero(words.row[:count] == words.row[places[-1] :])
    return start, combine([words.hash[start + i] for i in places])


def _short_lines(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of every line with ``LINE_WORDS`` words or fewer."""
    line = np.searchsorted(np.flatnonzero(data == 0x0A), words.start)
    first = np.flatnonzero(np.diff(line, prepend=-1).astype(bool) | np.diff(words.row, prepend=-1).astype(bool))
    size = np.diff(np.append(first, len(line)))
    found = [(first[size == n], combine([words.hash[first[size == n] + i] for i in range(n)]) ^ _LINE) for n in range(1, LINE_WORDS + 1)]
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _item_words(items: DataFrame) -> DataFrame:
    """``(item_id, words, seeds)`` of items with words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in blocks(batch.column("text")):
                words = Words(offsets, data, digits=True)
                size = np.diff(words.first)
                start, seed = (np.concatenate(part) for part in zip(*[_seeds(words, places) for places in SEEDS], strict=True))
                seeds = []
                for i, n in enumerate(size):
                    if n >= LEAST_WORDS:
                        seeds.append(np.unique(seed[words.row[start] == i]))
                    elif n:
                        whole = combine([words.hash[[k]] for k in range(words.first[i], words.first[i + 1])])
                        seeds.append(whole ^ _LINE if n <= LINE_WORDS else whole)
                keep, kind = np.flatnonzero(size), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").slice(first, len(offsets) - 1).take(pa.array(keep)),
                        pa.array([signed(words.hash[words.first[i] : words.first[i + 1]]) for i in keep], kind),
                        pa.array([signed(s) for s in seeds], kind),
                    ],
                    ["item_id", "words", "seeds"],
                )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, words array<bigint>, seeds array<bigint>")


def _place(passage: np.ndarray, item: np.ndarray, least: float) -> tuple[float, int, int]:
    """Score of the best alignment and the words of the passage from its start to its end; zeros below ``least``."""
    if len(item) < LEAST_WORDS:
        least = 1.0
    # A word of the item that the passage lacks can't match.
    if np.isin(item, passage).sum() / max(len(item), 1) < least:
        return 0.0, 0, 0
    value, end = align(passage, item)
    if value < least:
        return 0.0, 0, 0
    # The same alignment from behind ends where it starts.
    _, back = align(passage[:end][::-1], item[::-1])
    return value, end - back, end


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``(doc_id, item_id, score, first_word, end_word)`` of every item found in a document.

    ``score`` runs from 0 to 1, a word-by-word copy; only ``least`` and more are
    returned, the best place of each item. Words are runs of letters and digits in any
    case. Items with fewer than ``LEAST_WORDS`` words are found only if copied whole,
    those with up to ``LINE_WORDS`` only if the copy fills a line. Texts without words
    match nothing. Rows that share an id are one document, and null ids are kept as
    null. Other columns are ignored.
    """
    items = _item_words(items).checkpoint()
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    sizes = {r[0] for r in items.select(F.least(F.size("words"), F.lit(LEAST_WORDS))).distinct().collect()}
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    wanted = IdFilter.of(seeds, "seed")
    reach = longest + longest // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, offsets, data in blocks(batch.column("text")):
                words = Words(offsets, data, digits=True)
                patterns = [*SEEDS, *[tuple(range(n)) for n in sizes if LINE_WORDS < n < LEAST_WORDS]]
                found = [_seeds(words, places) for places in patterns]
                if min(sizes, default=LEAST_WORDS) <= LINE_WORDS:
                    found.append(_short_lines(words, data))
                hits = [(start[hit], seed[hit]) for start, seed in found for hit in [wanted.may_hold(signed(seed))]]
                start, seed = (np.concatenate(part) for part in zip(*hits, strict=True))
                order = np.argsort(start, kind="stable")
                start, seed = start[order], seed[order]
                out: list[tuple] = []
                for row, at, seed in zip(words.row[start].tolist(), start.tolist(), signed(seed).tolist(), strict=True):
                    lo, hi = max(int(words.first[row]), at - reach), min(int(words.first[row + 1]), at + reach)
                    if out and out[-1][0] == row and lo <= out[-1][2] and hi - out[-1][1] <= 4 * reach:
                        out[-1][2] = hi
                        out[-1][3].add(seed)
                    else:
                        out.append([row, lo, hi, {seed}])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([first + row for row, _, _, _ in out], pa.int64())),
                        pa.array([lo - int(words.first[row]) for row, lo, _, _ in out], pa.int64()),
                        pa.array([signed(words.hash[lo:hi]) for _, lo, hi, _ in out], pa.list_(pa.int64())),
                        pa.array([sorted(seeds) for _, _, _, seeds in out], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "at", "passage", "seeds"],
                )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=4096)  # copies of a passage are aligned once
        def place(passage: bytes, item: bytes) -> tuple[float, int, int]:
            return _place(np.frombuffer(passage, np.int64), np.frombuffer(item, np.int64), least)

        for batch in batches:
            scores, starts, ends = [], [], []
            for at, passage, words in zip(*[batch.column(c) for c in ("at", "passage", "words")], strict=True):
                value, start, end = place(passage.values.to_numpy().tobytes(), words.values.to_numpy().tobytes())
                scores.append(value)
                starts.append(at.as_py() + start)
                ends.append(at.as_py() + end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["doc_id", "item_id", "score", "first_word", "end_word"],
            )

    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id"))]
    passages = docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kinds[0]}, at bigint, passage array<bigint>, seeds array<bigint>"
    )
    suspects = (
        passages.withColumn("seed", F.explode("seeds"))
        .join(seeds, "seed")
        .groupBy("doc_id", "at", "item_id")
        .agg(F.first("passage").alias("passage"))
        .join(items.select("item_id", "words"), "item_id")
        .select("doc_id", "item_id", "at", "passage", "words")
    )
    found = suspects.mapInArrow(
        score, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word bigint, end_word bigint"
    ).where(F.col("score") >= least)
    best = F.max(F.struct("score", "first_word", "end_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def check_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all benchmark items in all documents."""
    return find_leaks(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
