"""Main text of pages: exact marginals, held-out pages with known articles, made-up odd pages."""

import html as entities
import itertools
import re

import numpy as np
import pytest

from tradewind.llm import main_text


@pytest.mark.parametrize("seed", range(10))
def test_marginals_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 6, 2)
    parents = [np.array([-1] + [rng.integers(0, i) for i in range(1, n)]) for n in sizes]
    own, under = rng.normal(size=(sizes.sum(), 3)), rng.normal(size=(3, 3))
    node, pair = main_text.Forest(parents).marginals(own, under)
    first = 0
    for parent in parents:
        n = len(parent)
        want, pairs = np.zeros((n, 3)), np.zeros((n, 3, 3))
        for states in itertools.product(range(3), repeat=n):
            weight = sum(own[first + i, s] for i, s in enumerate(states))
            weight = np.exp(weight + sum(under[states[parent[i]], states[i]] for i in range(1, n)))
            for i, s in enumerate(states):
                want[i, s] += weight
                if i:
                    pairs[i, states[parent[i]], s] += weight
        assert np.allclose(node[first : first + n], want / want[0].sum())
        assert np.allclose(pair[first + 1 : first + n], pairs[1:] / want[0].sum())
        first += n


def article(page: str) -> str:
    inner = re.search("<article>(.*)</article>", page, re.DOTALL).group(1).replace("<br>", " ")
    texts = [" ".join(entities.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", inner)]
    return "\n".join(t for t in texts if t)


def test_pages_not_used_for_fitting(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    weights = main_text.fit_pages(pages.where("page_id % 2 = 0"))
    held_out = pages.where("page_id % 2 = 1")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(held_out, weights).collect()}
    want = {r["page_id"]: article(r["html"]) for r in held_out.collect()}
    assert got == want
    # The same pages without any mark of what is what.
    bare = {k: re.sub("<(/?)(article|nav|footer)>", r"<\1div>", r) for k, r in held_out.select("page_id", "html").collect()}
    found = main_text.main_texts(list(bare.values()), weights)
    right = [text == want[k] for k, text in zip(bare, found, strict=True)]
    assert np.mean(right) > 0.9


# A made-up page with every kind of part around the main text.
PAGE = """<!DOCTYPE html><title>Not this</title><style>p{}</style><script>var t = "</p><p>nor this";</script>
<body><header class="site-header"><a href="/">Home</a></header><div id="sidebar"><p>Recent posts, and many more.</p></div>
<article><h1>A &amp; B</h1><p>One <a href="x">linked</a>\n\t text.<p>Two<br>lines &lt;b&gt;<div class="cookie-notice">We use cookies.</div>
<ul><li>first<li>second</ul><aside><p>Aside.</p></aside><section class="comments"><p>Great article!</p></section></article>
<form><p>Subscribe now</p><button>Go</button></form><div class="ad">Buy this.</div><footer>The end.</footer>"""


def test_parts_around_the_main_text(spark):
    want = "A & B\nOne linked text.\nTwo lines <b>\nfirst\nsecond"
    plain = PAGE.replace("<article>", '<div class="post">').replace("</article>", "</div>")
    long = "<article>" + "<p>word " * 100_000 + "</article>"
    rows = [(1, PAGE, "x"), (1, PAGE, "x"), (2, plain, None), (3, None, ""), (None, "", ""), (4, "<nav><a>x</a></nav>", ""), (5, long, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    none = main_text.fit_pages(pages.limit(0))
    for weights in (none, main_text.fit_pages(pages)):
        got = main_text.extract_main_text(pages, weights)
        assert got.columns == ["page_id", "text"]
        texts = [r["text"] for r in got.collect()]
        assert texts[:6] == [want, want, want, "", "", ""] and texts[6] == "\n".join(["word"] * 100_000)
    assert main_text.extract_main_text(pages.limit(0), none).count() == 0
