"""Decontamination: alignment against a plain table, planted and edited items are found."""

import random

import numpy as np
import pytest

from tradewind.llm import decontamination as dec
from tradewind.llm.tables import documents


def plain(passage, item):
    table = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, x in enumerate(item, 1):
        for j, y in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(max(row) for row in table) / (2 * len(item))


@pytest.mark.parametrize("seed", range(50))
def test_alignment(seed):
    rng = np.random.default_rng(seed)
    passage, item = rng.integers(0, 4, rng.integers(1, 30)), rng.integers(0, 4, rng.integers(1, 15))
    assert dec.align(passage, item)[0] == pytest.approx(plain(passage, item))


def test_edited_items_are_found(spark):
    rng = random.Random(4)  # made-up items and documents for the test
    vocabulary = [a + b for a in "bcdfgklmnp" for b in ["a", "en", "il", "os", "uth", "ar", "esk"]]
    items = [(i, " ".join(rng.choices(vocabulary, k=30))) for i in range(20)]
    docs, want = [(None, None), (-1, ""), (-2, "a b"), (-3, "x " * 40000), (-4, "so a b is")], {(-2, 99)}
    for n in range(200):
        words = rng.choices(vocabulary, k=rng.choice([20, 200]))
        if n % 4 == 0:
            item = items[n // 4 % 20]
            copy = item[1].split()
            for _ in range(n % 5):
                copy[rng.randrange(len(copy))] = "changed"
            if n % 3 == 0:
                copy.insert(10, "added")
            at = rng.randrange(len(words))
            words[at:at] = [w.upper() + "," for w in copy]
            want.add((n, item[0]))
        docs.append((n, " ".join(words)))
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as item_id", "2 as words")
    items_df = spark.createDataFrame([*items, (98, None), (99, "a b")], "item_id bigint, text string").selectExpr("*", "3 as seeds")
    rows = dec.find_leaks(docs_df, items_df).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == want
    texts = dict(docs)
    for r in rows:
        if r["item_id"] == 99:
            continue
        span = [w.strip(",").lower() for w in texts[r["doc_id"]].split()[r["first_word"] : r["end_word"]]]
        assert len(set(span) & set(items[r["item_id"]][1].split())) > 10 and len(span) < 36


def test_edited_copies_in_most_documents_are_found(spark):
    rng = random.Random(5)  # made-up items and documents for the test
    vocabulary = [a + b for a in "bcdfgklmnp" for b in ["a", "en", "il", "os", "uth", "ar", "esk"]]
    items = [(i, " ".join(rng.choices(vocabulary, k=20))) for i in range(3)]
    docs = []
    for n in range(90):
        copy = items[n % 3][1].split()
        copy[7] = "changed"
        docs.append((n, " ".join(rng.choices(vocabulary, k=30) + copy)))
    rows = dec.find_leaks(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(n, n % 3) for n in range(90)}


def test_short_numeric_and_often_edited_items(spark):
    # Made-up items and documents for the test.
    items = ["What is 12 times 34 plus 5", "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3", "yes", "the seven old sailors left port at dawn while rain fell over quiet grey hills"]
    words = items[3].split()
    added = " ".join(w + (" indeed" if i % 2 else "") for i, w in enumerate(words))
    changed = " ".join("thing" if i % 4 == 2 else w for i, w in enumerate(words))
    missing = " ".join(w for i, w in enumerate(words) if i % 3 != 2)
    docs = ["so: what is 12 times 34 plus 5?", "what is 12 times 34 minus 5", "pi 3 1 4 1 5 9 2 6 5 3 5 8 9 7 9 3.", "yes, of course", "a\nYes.\nb", added, changed, missing]
    rows = dec.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (2, 1), (4, 2), (5, 3), (6, 3), (7, 3)}


def test_recall_against_aligning_all_pairs(spark, sf0001):
    docs, items = documents(spark, sf0001), spark.read.parquet(f"{sf0001}/benchmark.parquet")
    got = {(r["doc_id"], r["item_id"]) for r in dec.find_leaks(docs, items).collect()}
    split = {r["item_id"]: np.array(r["words"]) for r in dec._item_words(items).collect()}
    texts = {r["item_id"]: np.array(r["words"]) for r in dec._item_words(docs.selectExpr("doc_id as item_id", "text")).collect()}
    want = {(d, i) for d, text in texts.items() for i, item in split.items() if np.isin(item, text).mean() >= dec.LEAST_SCORE and dec._place(text, item, dec.LEAST_SCORE)[0]}
    assert got <= want and len(got) >= 0.99 * len(want) > 0


def test_empty_tables(spark, sf0001):
    docs, items = documents(spark, sf0001), spark.read.parquet(f"{sf0001}/benchmark.parquet")
    assert dec.find_leaks(docs.limit(0), items).count() == 0
    assert dec.find_leaks(docs, items.limit(0)).count() == 0
