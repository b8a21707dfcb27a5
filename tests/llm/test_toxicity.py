"""Toxicity: segments against brute force, accuracy on held-out labels."""

import numpy as np
import pytest

from tradewind.llm import toxicity as tox
from tradewind.llm.tables import documents


def brute(scores, lo=0):
    best = max(
        ((sum(scores[i:j]), -(j - i), -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
        default=None,
    )
    if best is None or best[0] <= 0:
        return []
    i, j = best[3:]
    return [*brute(scores[:i], lo), (lo + i, lo + j, best[0]), *brute(scores[j:], lo + j)]


@pytest.mark.parametrize("seed", range(40))
def test_segments_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = np.round(rng.normal(-0.2, 2, rng.integers(0, 18)), 6)
    got, want = tox.maximal_segments(scores), brute(scores.tolist())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = tox.score_corpus(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    hits = {k: [r["predicted"] == k for r in rows if r["toxic"] == k] for k in (0, 1)}
    assert np.mean(hits[0]) > 0.95 and np.mean(hits[1]) > 0.6


def test_odd_rows(spark, sf001):
    labels = tox.training_labels(spark, sf001)
    model = tox.fit_toxicity(documents(spark, sf001), labels)
    # Made-up insults for the test.
    insults = "  é you stupid idiot, pathetic worthless moron\n"
    rows = [(None, None), (1, ""), (1, ""), (2, " \n"), (3, insults), (4, "fine words " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0.5 as score")
    got = tox.score_toxicity(docs, model).collect()
    assert len(got) == 6
    assert {r["doc_id"] for r in got if r["score"] >= 0.5} == {3}
    (span,) = next(r["passages"] for r in got if r["doc_id"] == 3)
    assert "stupid idiot, pathetic worthless moron" in insults[span["start"] : span["end"]]
    none = tox.fit_toxicity(docs, labels.limit(0))
    assert {r["score"] < 0.5 for r in tox.score_toxicity(docs, none).collect()} == {True}


def test_texts_stay_in_place(spark, sf001, monkeypatch):
    """Even with labels too many to broadcast, fitting shuffles no text."""
    shuffled = []

    def check(sample):
        plan = sample._jdf.queryExecution().executedPlan().toString()
        shuffled.extend(line for line in plan.splitlines() if "text" in line and "BroadcastExchange" not in line and "Exchange" in line)
        shuffled.extend(line for line in plan.splitlines() if "SortMergeJoin" in line)
        return np.zeros((tox._BUCKETS * (len(tox._STEMS) + 1), 2), dtype=np.float32)

    monkeypatch.setattr(tox, "_count_words", check)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tox.fit_toxicity(documents(spark, sf001), tox.training_labels(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled == []
