"""Repeat removal against brute force over every string of the length."""

import hashlib
import random
from collections import Counter

import pytest

from tradewind.llm import repeats
from tradewind.llm.tables import documents


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    count = Counter(hash(r[i : i + length]) for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone, end = bytearray(len(r)), 0
        for i in range(len(r) - length + 1):
            if count[hash(r[i : i + length])] > 1:
                for k in range(max(i, end), i + length):
                    gone[k] = 1
                end = i + length
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out.append((len(r), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def check(spark, texts, length=400):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as row", "2 as seed")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(df, length).collect()}
    for i, want in enumerate(expected(texts, length)):
        assert got[i] == want, i


@pytest.mark.parametrize("together", [1500, 3])
def test_edited_copies(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "_SORTED_TOGETHER", together)
    rng = random.Random(together)
    letters = "abcdefgh é"
    base = "".join(rng.choices(letters, k=2500))
    texts = [None, "", "x" * 399, "y" * 400, "z" * 401, "ab" * 900, base, base[300:720], base[300:600]]
    texts += [base[:1200] + "".join(rng.choices(letters, k=200)) + base[1200:]] * 2
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = rng.choice("XYZ")
        texts.append("".join(copy[rng.randrange(800) :]))
    texts += ["".join(rng.choices(letters, k=rng.randint(300, 900))) + base[500:1100] for _ in range(8)]
    check(spark, texts)
    check(spark, texts, 256)


def test_documents(spark, sf001):
    check(spark, [r["text"] for r in documents(spark, sf001).orderBy("doc_id").select("text").collect()])


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_intervals():
    # Suffixes with these common prefixes: three share 2, within them two share 5.
    assert list(repeats.prefix_intervals([2, 5, 0, 3])) == [(5, 1, 2), (2, 0, 2), (3, 3, 4), (0, 0, 4)]
