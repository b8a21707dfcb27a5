"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores by how much more often it stands in toxic than in clean
labelled texts. The estimate for a word leans on that of its first letters,
which leans on an even chance (Dirichlet priors, one inside the other), so new
forms of a known stem are recognised. A linear scan finds every maximal
run of words whose scores add up, and an extreme-value law fitted on clean
texts says how surprising a run is in a text of that length. The surprise of
all significant passages decides about the document.

The model consists of tables of fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.tables import documents, hashed_sample
from tradewind.llm.textarrays import Words, blocks

# Labelled texts used for word counts and for calibration, at most (half of them toxic).
COUNTED_TEXTS = 16_000
CALIBRATION_TEXTS = 8_000
FOLDS = 5

_BUCKETS = 1 << 19
_STEMS = (4, 6)  # bytes of a word's start that give it its prior; the whole word comes last
_PRIOR_WEIGHT = 4.0
_DRIFT = 0.5
_LIMITS = (-1.0, 6.0)


def word_buckets(words: Words) -> list[np.ndarray]:
    """Table positions of each word's stems and of the word itself."""
    ends = [np.minimum(words.start + size, words.end) for size in _STEMS]
    stems = [words.prefix.substrings(words.start, end) for end in ends]
    return [(h % np.uint64(_BUCKETS)).astype(np.int64) + k * _BUCKETS for k, h in enumerate([*stems, words.hash])]


class WordOdds:
    """Scores words from the counts of their stems and themselves.

    The score is the cautious end of the log-odds (one standard error towards
    0), within limits and less a constant, so that ordinary text adds up to
    less and less.
    """

    def __init__(self, counts: np.ndarray):
        """``counts`` has a row ``(toxic, clean)`` for each table position."""
        self._counts = counts
        totals = counts[-_BUCKETS:].sum(axis=0)
        self._share = float(totals[0] / totals.sum()) if totals.min() > 0 else 0.5
        self._known = totals.min() > 0

    def __call__(self, words: Words) -> np.ndarray:
        if not self._known:
            return np.full(len(words.hash), -_DRIFT)
        rate = np.full(len(words.hash), self._share)
        for bucket in word_buckets(words):
            toxic, clean = self._counts[bucket, 0], self._counts[bucket, 1]
            rate = (toxic + _PRIOR_WEIGHT * rate) / (toxic + clean + _PRIOR_WEIGHT)
            seen = toxic + clean + _PRIOR_WEIGHT
        rate = np.clip(rate, 1e-6, 1 - 1e-6)
        odds = np.log(rate / (1 - rate)) - np.log(self._share / (1 - self._share))
        error = 1 / np.sqrt(seen * rate * (1 - rate) + 0.25)
        cautious = np.sign(odds) * np.maximum(np.abs(odds) - error, 0)
        return np.clip(cautious, *_LIMITS) - _DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(first, end, score)``, in order, in linear time.

    The best run of the sequence, then the best of what is left on either side
    of it, and so on, as long as scores are positive.
    """
    if not (scores > 0).any():
        return []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[list[float]] = []  # first, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, after = i, sums[i], sums[i + 1]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j = int(stack[j][4])
            if j < 0 or stack[j][3] >= after:
                stack.append([first, i + 1, before, after, j])
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
    return [(int(s[0]), int(s[1]), float(s[3] - s[2])) for s in stack]


@dataclass
class ToxicityModel:
    counts: np.ndarray
    rate: float = 1.0  # of the extreme-value law of a clean text's best score
    scale: float = 0.1
    intercept: float = -2.0
    slope: float = 0.5

    def surprise(self, score: float, words: int) -> float:
        """``-ln`` of how many such passages clean text of this length would have."""
        return self.rate * score - float(np.log(max(self.scale * words, 1.0)))

    def evidence(self, segments: list[tuple[int, int, float]], words: int) -> float:
        return sum(max(0.0, self.surprise(score, words)) for _, _, score in segments)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.minimum(evidence, 200.0))))


def _scan(counts: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, float]], list]]:
    """``(row, words, segments, byte spans of the segments)`` of every text."""
    odds = WordOdds(counts)
    for first, offsets, data in blocks(texts):
        words = Words(offsets, data, letters=True)
        scores = odds(words)
        positive = np.add.reduceat(np.append(scores > 0, False).astype(np.int64), words.first[:-1])
        positive[np.diff(words.first) == 0] = 0
        for i, (lo, hi) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            segments = maximal_segments(scores[lo:hi]) if positive[i] else []
            at = offsets[i]
            spans = [(int(words.start[lo + a] - at), int(words.end[lo + b - 1] - at)) for a, b, _ in segments]
            yield first + i, hi - lo, segments, spans


def _count_words(labelled: DataFrame) -> np.ndarray:
    """For each table position and class, how many of ``(text, toxic)`` hold such a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, _BUCKETS * (len(_STEMS) + 1)), dtype=np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, offsets, data in blocks(batch.column("text")):
                words = Words(offsets, data, letters=True)
                kind = toxic[first + words.row]
                for bucket in word_buckets(words):
                    # Each text counts a word once, so that one text full of it says little.
                    once = np.unique(words.row * table.shape[1] + bucket, return_index=True)[1]
                    for k in (0, 1):
                        table[k] += np.bincount(bucket[once][kind[once] == k], minlength=table.shape[1])
        at = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[1][at]), pa.array(table[0][at])], ["at", "t", "c"])

    # One row per table position at most.
    rows = (
        labelled.mapInArrow(count, "at bigint, t bigint, c bigint")
        .groupBy("at")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .toArrow()
    )
    table = np.zeros((_BUCKETS * (len(_STEMS) + 1), 2), dtype=np.float32)
    table[rows["at"].to_numpy()] = np.stack([rows["t"].to_numpy(), rows["c"].to_numpy()], axis=1)
    return table


def _calibrate(model: ToxicityModel, best: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> None:
    """Fit the extreme-value law on clean texts: equal tails of the best score at two heights."""
    clean = toxic == 0
    top = best[clean]
    if (top > 0).sum() >= 20:
        # Beyond a height, the best score of clean texts falls off exponentially.
        model.rate = float(np.clip(1 / max(1e-3, top[top > 0].mean()), 0.3, 2.0))
    expected = np.exp(-model.rate * np.maximum(top, 0))
    # On average, clean texts then hold one passage like their best in scale * length words.
    model.scale = float(np.clip(1 / max(1e-9, (expected * length[clean]).mean()), 1e-6, 1.0)) if len(top) else 0.1


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Newton steps for ``P(y) = 1 / (1 + exp(-(a + b x)))`` with a small ridge; classes weigh the same."""
    if y.min() == y.max():
        return -2.0, 0.5
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    ridge = np.diag([1e-3, 1e-3]) * len(x)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge @ beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 1e-3))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, counted: int = COUNTED_TEXTS, calibration: int = CALIBRATION_TEXTS
) -> ToxicityModel:
    """Fit on the texts of ``(doc_id, text)`` that ``(doc_id, toxic)`` labels 0 or 1; other labels are ignored.

    At most ``counted`` texts give the word counts and ``calibration`` others the
    calibration, half of them toxic if there are so many, chosen by a hash of
    the id. Without examples of both classes every document gets the same score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    half = (counted + calibration) // 2
    picks = [hashed_sample(known.where(F.col("toxic") == k), half, "doc_id") for k in (0, 1)]
    part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("part")), F.lit(counted + calibration))
    # The choice is made on labels alone and has a fixed bound, so it is sent to the texts, not they to it.
    chosen = picks[0].unionByName(picks[1]).distinct().withColumn("counts", part < counted)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    model = ToxicityModel(_count_words(sample.where("counts").select("text", "toxic")))
    counts = model.counts

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, [s for _, _, s in segments]) for _, n, segments, _ in _scan(counts, batch.column("text"))]
            n, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(n, pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                ["toxic", "n", "scores"],
            )

    rows = sample.where("not counts").select("text", "toxic").mapInArrow(measure, "toxic int, n bigint, scores array<double>").collect()
    if rows:
        toxic = np.array([r["toxic"] for r in rows])
        length = np.array([max(1, r["n"]) for r in rows], dtype=float)
        _calibrate(model, np.array([max(r["scores"], default=0.0) for r in rows]), length, toxic)
        evidence = np.array([model.evidence([(0, 0, s) for s in r["scores"]], r["n"]) for r in rows])
        model.intercept, model.slope = _fit_logistic(np.minimum(evidence, 200.0), toxic.astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, passages)`` of every row; the score is a probability from 0 to 1.

    ``passages`` lists ``(start, end, surprise)`` of each significant passage in
    characters. Texts without words have none, like null texts, and get the
    lowest score. Repeated rows are scored alike; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            evidence, passages = np.zeros(len(texts)), []
            for row, n, segments, places in _scan(model.counts, texts):
                evidence[row] = model.evidence(segments, n)
                spans = []
                if evidence[row] > 0:
                    raw = texts[row].as_py().encode()
                    for (_, _, value), (a, b) in zip(segments, places, strict=True):
                        if (surprise := model.surprise(value, n)) > 0:
                            start = len(raw[:a].decode())
                            spans.append({"start": start, "end": start + len(raw[a:b].decode()), "surprise": surprise})
                passages.append(spans)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.probability(evidence)), pa.array(passages, kind)],
                ["doc_id", "score", "passages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, passages array<struct<start: int, end: int, surprise: double>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def fold(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels outside the held-out fold."""
    return spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic").where(fold() != 0)


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out fifth."""
    docs = documents(spark, source_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, source_dir)))
    return scored.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
