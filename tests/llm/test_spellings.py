"""Spelling variants against comparing all words with all others."""

import collections
import re

import numpy as np
import pytest

from tradewind.llm import spellings


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts):
    runs = (r for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = collections.Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r) for r in runs)
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    out = {}
    for w in n:
        others = sorted((-n[o], o) for o in n if near(w, o))
        form = others[0][1] if others and -others[0][0] >= 5 * n[w] else None
        out[w] = [form, w, n[w], len(others), n.get(form)]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("queries", [3, 1 << 14])
def test_equals_comparing_all_words(spark, queries, monkeypatch):
    monkeypatch.setattr(spellings, "_QUERIES", queries)
    rng = np.random.default_rng(queries)
    # Made-up words over few letters, so that many are near each other.
    words = {"".join(rng.choice(list("abÀé"), rng.integers(6, 12))) for _ in range(500)}
    words |= {w[:i] + c + w[i:] for w in sorted(words)[:60] for i, c in [(3, w[3]), (len(w) // 2, "a"), (0, "b")]}
    texts = [" ".join([w] * int(5 ** rng.uniform(0.8, 4))) for w in sorted(words)]
    texts += [None, "", "-", "Straßen straßen STRAßen strassen " * 5, "hyphen-ation " * 9, "x" * 50_000 + ("." + "x" * 50_000) * 5]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(5)
    got = {r["word"]: tuple(r)[1:] for r in spellings.spelling_variants(docs).collect()}
    assert got == brute(texts)
    assert any(r[1] != r[0] for r in got.values() if r[0])
    assert spellings.spelling_variants(docs.limit(0)).count() == 0


def test_corpus_sample(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r["word"]: tuple(r)[1:] for r in spellings.spelling_variants(docs).collect()}
    assert got == brute([r["text"] for r in docs.select("text").collect()]) and len(got) > 500
