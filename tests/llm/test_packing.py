"""Packing: exact ids, every piece placed once, few sequences."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradewind.llm import packing
from tradewind.llm.tables import documents


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([16, 100, 4096])
    counts = {rng.randint(1, capacity): rng.randint(1, 500) for _ in range(rng.randint(1, 300))}
    plan = packing.plan_packing(counts, capacity)
    used, seen = {}, {}
    for length, rank, count, sequence, offset in plan.tolist():
        for k in range(count):
            used.setdefault(sequence + k, []).append((offset, length))
            seen.setdefault(length, []).append(rank + k)
    assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in counts.items()}
    for items in used.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted(used) == list(range(len(used)))


def test_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(5)
    lengths = np.minimum(4096, rng.lognormal(6.5, 1.0, 50000).astype(int) + 1)
    counts = dict(zip(*[x.tolist() for x in np.unique(lengths, return_counts=True)], strict=True))
    plan = packing.plan_packing(counts)
    sequences = (plan[:, 2] + plan[:, 3]).max()
    assert sequences <= 1.005 * -(-lengths.sum() // 4096)


def test_word_cache_gives_the_tokenizers_ids():
    path = packing.default_tokenizer()
    plain, words = Tokenizer.from_file(path), packing.WordIds(path)
    # Made-up texts for the test, with control strings and unusual blanks.
    texts = [
        "", " ", "Don't stop., it's 'so' 12,5.", "a\tb\r\nc d e\x1cf\x85g", "é é. ́x ΑΣ. ΑΣ, İ. K",
        "x<|endoftext|>y <|startoftext|> <|EndOfText|>, z.", "\x01 a\x01b, \x01\x01.", "日本語。 中文, ١٢٣. _a_, a_. 😀. a😀,", "word. word, Word. WORD",
        "J\u030c. T\u0308 a.. b., ½. 5. ², \u2126. A\u030a. x_. é.", "<|STARTOFTEXT|> A.\n\nB,\u2028c.",
    ]
    for _ in range(2):
        for text, ids in zip(texts, words(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_documents_round_trip(spark, sf0001):
    docs = documents(spark, sf0001).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (-3, "long. " * 5000)], "doc_id bigint, text string")
    docs = docs.unionByName(odd)
    path = packing.default_tokenizer()
    packed = packing.pack_pieces(packing.token_pieces(docs, path, 512, keep_ids=True), 512).cache()
    plain = Tokenizer.from_file(path)
    want = sorted((r["doc_id"], plain.encode(r["text"] or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    got = {}
    for r in packed.orderBy("doc_id", "start").collect():
        got.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert got.pop(-2) == [1, 1]
    assert sorted(got.items()) == [w for w in want if w[0] != -2]
    whole = packing.assemble_sequences(packed).collect()
    assert sum(len(r["ids"]) for r in whole) == 4 * sum(len(w[1]) for w in want)
    assert max(len(r["ids"]) for r in whole) <= 4 * 512


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, length string")
    assert packing.pack_documents(docs).count() == 0
