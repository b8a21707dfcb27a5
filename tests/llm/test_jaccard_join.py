"""Jaccard join against brute force over all pairs of small made-up corpora."""

import random
import re

import pytest

from tradewind.llm import jaccard_join
from tradewind.llm.components import connected_components
from tradewind.llm.tables import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 75 * (len(a) + len(b) - both):
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as component", "'x' as keys")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(df).collect()}
    assert got == expected(rows)


def test_documents(spark, sf001):
    check(spark, [(r["doc_id"], r["text"]) for r in documents(spark, sf001).select("doc_id", "text").collect()])


@pytest.mark.parametrize("part", [2000, 7])
def test_edited_copies_and_odd_texts(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "_PART", part)
    rng = random.Random(part)
    words = [f"w{i}" for i in range(400)]
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "a b c"), (-5, "A\tB  c"), (-6, "a b"), (-7, "é ÉA"), (-8, "é Éa")]
    n = 0
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([5, 6, 9, 40, 120, 300]))
        for _ in range(rng.choice([1, 2, 3, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((n, " ".join(copy)))
            n += 1
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(40):
        rows.append((n, passage + " " + " ".join(rng.choices(words, k=rng.choice([5, 10, 15, 19, 20, 21, 60])))))
        n += 1
    check(spark, rows)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id bigint, text string"
    assert jaccard_join.jaccard_components(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (0, "a b")], schema)
    got = sorted(tuple(r) for r in jaccard_join.jaccard_components(rows).where("doc_id is not null").collect())
    assert got == [(0, 1, 0), (1, 1, 0), (1, 1, 0)]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").unionByName(spark.sql("select 1000L a, 1001L b"))
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}
