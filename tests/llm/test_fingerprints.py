"""Fingerprints: peeling finds exactly the passages that differ."""

import numpy as np

from tradewind.llm import fingerprints as fp


def test_peeling_finds_the_difference():
    rng = np.random.default_rng(1)
    shared = rng.integers(1, 2**63, 5000, dtype=np.uint64)
    left, right = rng.integers(1, 2**63, 20, dtype=np.uint64), rng.integers(1, 2**63, 15, dtype=np.uint64)
    a, b = fp.Sketches(2, 96), fp.Sketches(2, 96)
    zero = np.zeros(5020, dtype=np.int64)
    a.add(np.concatenate([shared, left]), zero)
    b.add(np.concatenate([shared, right]), zero[:5015])
    b.add(shared[:3000], zero[:3000] + 1)
    digest, row, sign, clean = (a - b).peel()
    assert clean.tolist() == [True, False]
    assert set(digest[(row == 0) & (sign == 1)].tolist()) == set(left.tolist())
    assert set(digest[(row == 0) & (sign == -1)].tolist()) == set(right.tolist())


def test_likeness_equals_set_comparison():
    texts = ["", "a", "a b c\nd e f " * 3, " ".join(map(str, range(900))), " ".join(map(str, range(450, 1400))), "é\nb"]
    digest, row = fp.passages(texts)
    sets = [set(digest[row == i].tolist()) for i in range(len(texts))]
    left, right = (x.ravel() for x in np.meshgrid(range(len(texts)), range(len(texts))))
    got = fp.likeness(digest, row, len(texts), left, right)
    for i, j, near in zip(left, right, got, strict=True):
        both = len(sets[i]) + len(sets[j])
        assert abs(near - (2 * len(sets[i] & sets[j]) / both if both else 1)) < 1e-12


def test_stored_fingerprints_tell_the_difference():
    lines = [f"line number {i} of a text" for i in range(60)]
    texts = ["\n".join(lines), "\n".join([*lines[:20], "another line", *lines[21:]]), "\n".join(reversed([*lines, *map(str, range(200))]))]
    digest, row = fp.passages(texts)
    sets = [set(digest[row == i].tolist()) for i in range(3)]
    sketches = fp.Sketches(3, fp.CELLS)
    sketches.add(digest, row)
    stored = [sketches.encoded(i, len(sets[i])) for i in range(3)]
    left, right = fp.stored_difference(stored[0], stored[1])
    assert set(left) == sets[0] - sets[1] and set(right) == sets[1] - sets[0] and left and right
    assert fp.stored_difference(stored[0], stored[0]) == ([], [])
    assert fp.stored_difference(stored[0], stored[2]) is None


def test_versions_in_odd_rows(spark):
    rows = [(1, None, ""), (1, None, ""), (None, "a b\nc", None), (2, "same words here", "same words here"), (3, "y z " * 300000, "y z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, old string").selectExpr("*", "'x' as near_old", "1 as n")
    got = fp.compare_versions(docs, "text", ["old"])
    assert got.columns == ["doc_id", "n", "text", "old", "near_old"]
    assert [r["near_old"] for r in got.collect()][:4] == [1, 1, 0, 1]
    assert fp.compare_versions(docs.limit(0), "text", ["old"]).count() == 0
