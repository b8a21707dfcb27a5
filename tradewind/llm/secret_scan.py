"""Secrets in texts: known patterns, and strings that pass for random.

Everything is an expression on one row, so the scan runs inside Spark's
generated code and shuffles nothing.

Besides keys with a known shape, long runs of code-like characters are tested
for randomness. The characters that occur tell the encoding and its alphabet.
Three tests then ask whether the string could be uniform noise over it: a
chi-squared test of the character counts, a runs test of digits against other
characters, and the correlation of neighbouring characters. Ordinary
identifiers fail; what is left counts as a secret. The bar for failing is set
per length class, so that among all strings discarded as ordinary at most a
given share would be random ones (Benjamini-Hochberg).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.tables import documents, text_or_empty

# Kind, pattern, group that must have a minimum length, that length.
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Whole-string pattern, letters in the alphabet, fewest characters for the tests to tell it from words.
ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 20),
    (r"^([a-z]+|[A-Z]+)$", 26, 60),
    (r"^[A-Z2-7]+=*$", 32, 20),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36, 20),
    (r"^[A-Za-z]+$", 52, 120),
    (r"^[A-Za-z0-9]+$", 62, 20),
)
OTHER = (64, 24)
FALSE_DISCOVERY_RATE = 0.01
_BINS = 200  # of -10 log10(p)

_SPAN = "struct<start: int, rank: int, end: int, kind: string, text: string>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches that do not overlap, as an array of ``(start, rank, end, kind, text)``.

    Positions count characters from 0. A match whose ``group`` is shorter than
    ``least`` is dropped after it has been consumed. Each search starts where
    the last match ended, so the time is linear in the text.
    """
    stepwise = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, found = (F.regexp_extract_all(text, stepwise, F.lit(i)) for i in (1, 2))
    checked = F.regexp_extract_all(text, stepwise, F.lit(2 + group)) if group else found

    # The three lists are computed once, as fields of a one-element array.
    lists = F.array(F.struct(gaps.alias("gaps"), found.alias("found"), checked.alias("checked")))
    none = F.from_json(F.lit("[]"), f"array<{_SPAN}>")

    def walk(m: Column) -> Column:
        steps = F.zip_with(m["gaps"], m["found"], lambda g, f: F.struct(F.length(g).alias("gap"), f.alias("text")))
        steps = F.zip_with(steps, m["checked"], lambda s, c: F.struct(s["gap"].alias("gap"), s["text"].alias("text"), F.length(c).alias("size")))

        def step(state: Column, s: Column) -> Column:
            start = state["at"] + s["gap"]
            end = start + F.length(s["text"])
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), s["text"].alias("text")
            )
            spans = F.when(s["size"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]

    return F.when(text.rlike(pattern), F.transform(lists, walk)[0]).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal law, to about 1e-7 (a five-term rational formula)."""
    a = F.abs(z)
    t = 1 / (1 + 0.2316419 * a)
    weights = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    series = F.lit(0.0)
    for w in reversed(weights):
        series = (series + w) * t
    tail = F.exp(-a * a / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(text: Column) -> Column:
    """``(n, p)`` of a string: its length, and how likely noise of its encoding looks so uneven.

    ``p`` is null where the string is too short to be told from a word.
    """
    size, least = F.lit(OTHER[0]), F.lit(OTHER[1])
    for pattern, letters, fewest in reversed(ENCODINGS):
        size = F.when(text.rlike(pattern), letters).otherwise(size)
        least = F.when(text.rlike(pattern), fewest).otherwise(least)
    codes = F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), F.ascii)

    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + of(x).cast("double"))

    # The squared count of a character is 1 + 3 + 5 ... over its places in the sorted string.
    def tally(t: Column, c: Column) -> Column:
        run = F.when(t["last"] == c, t["run"] + 2).otherwise(F.lit(1))
        return F.struct(c.alias("last"), run.alias("run"), (t["sum"] + run.cast("double")).alias("sum"))

    def neighbours(x: Column) -> Column:
        return F.zip_with(
            F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        )

    # Sums over the characters become fields, so that each is computed once per string.
    def sums(s: Column) -> Column:
        x = s["codes"]
        zero = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"))
        return F.struct(
            x.alias("codes"), s["k"].alias("k"), s["least"].alias("least"), neighbours(x).alias("pairs"),
            (total(x, lambda c: c) / F.size(x).cast("double")).alias("mean"),
            F.aggregate(F.sort_array(x), zero, tally)["sum"].alias("squares"),
            total(x, lambda c: c.between(48, 57).cast("int")).alias("digits"),
        )

    def spreads(s: Column) -> Column:
        mean, pairs = s["mean"], s["pairs"]
        return F.struct(
            F.size(s["codes"]).alias("n"), *[s[c].alias(c) for c in ("k", "least", "squares", "digits")],
            total(pairs, lambda p: (p["a"].between(48, 57) != p["b"].between(48, 57)).cast("int")).alias("changes"),
            total(s["codes"], lambda c: F.pow(c - mean, 2)).alias("variance"),
            total(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)).alias("lagged"),
        )

    def judge(s: Column) -> Column:
        n, k = s["n"].cast("double"), s["k"].cast("double")
        chi = (k / n * s["squares"] - n) / (k - 1)
        spread = 2 / (9 * (k - 1))
        uneven = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)), 1 / 3) - (1 - spread)) / F.sqrt(spread))

        both = 2 * s["digits"] * (n - s["digits"])
        runs = 1 + s["changes"]
        deviation = F.sqrt(both * (both - n) / (n * n * (n - 1)))
        clumped = F.when(deviation > 0, 2 * _upper_tail(F.abs(runs - both / n - 1) / deviation)).otherwise(1.0)

        serial = F.when(
            s["variance"] > 0, 2 * _upper_tail(F.abs(s["lagged"] / s["variance"] + 1 / n) * F.sqrt(n))
        ).otherwise(0.0)
        p = F.least(F.lit(1.0), 3 * F.least(uneven, clumped, serial))
        return F.struct(s["n"].alias("n"), F.when(n >= s["least"], p).alias("p"))

    state = F.array(F.struct(codes.alias("codes"), size.alias("k"), least.alias("least")))
    for step in (sums, spreads, judge):
        state = F.transform(state, step)
    return state[0]


def _length_class(n: Column) -> Column:
    return F.least(F.floor(F.log2(n / F.lit(16.0)) * 2), F.lit(11)).cast("int")


def _bin(p: Column) -> Column:
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-30)))), F.lit(_BINS)).cast("int")


def ordinary_bars(tests: DataFrame, rate: float) -> list[int]:
    """For each length class, the bin of p from which a string is discarded as ordinary.

    ``tests`` has ``(length_class, bin)`` of every string tested; at most 12 x 201
    counts are compared here, whatever the number of strings.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in tests.groupBy("length_class", "bin").count().collect():
        counts.setdefault(r["length_class"], {})[r["bin"]] = r["count"]
    bars = [_BINS + 1] * 12
    for length_class, bins in counts.items():
        total, seen = sum(bins.values()), 0
        for b in sorted(bins, reverse=True):
            seen += bins[b]
            if 10 ** (-b / 10) <= rate * seen / total:
                bars[length_class] = b
    return bars


def scan_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``(doc_id, spans)``: known patterns and random strings outside them, by position.

    Each span is ``(start, rank, end, kind, text)``. A null text is empty;
    repeated rows are scanned alike; other columns are ignored. What the scan
    found is checkpointed, since the bars come from all of it.
    """
    text = text_or_empty("text")
    base = F.flatten(F.array(*[find_spans(text, k, i, p, g, n) for i, (k, p, g, n) in enumerate(PATTERNS)]))
    found = docs.select(
        "doc_id", base.alias("base"), find_spans(text, "random", len(PATTERNS), CANDIDATE).alias("maybe")
    )
    tested = found.select(
        "doc_id",
        "base",
        F.transform(
            F.filter("maybe", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))),
            lambda m: F.struct(m.alias("span"), randomness(m["text"]).alias("test")),
        ).alias("maybe"),
    ).checkpoint()
    tests = tested.select(F.explode("maybe").alias("m")).where("m.test.p is not null")
    bars = ordinary_bars(tests.select(_length_class(F.col("m.test.n")).alias("length_class"), _bin(F.col("m.test.p")).alias("bin")), rate)
    bar = F.array(*[F.lit(b) for b in bars])
    random = F.filter(
        "maybe",
        lambda m: m["test"]["p"].isNotNull() & (_bin(m["test"]["p"]) < F.get(bar, _length_class(m["test"]["n"]))),
    )
    return tested.select(
        "doc_id", F.sort_array(F.concat("base", F.transform(random, lambda m: m["span"]))).alias("spans")
    )


def scan_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find secrets in all documents; counts and positions by kind."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return scan_secrets(documents(spark, source_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("random"),
    )
