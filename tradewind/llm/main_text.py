"""Main text of web pages, by a tree-structured model over each page's elements.

Every block element and every text block of a page is a node with one of three
states: part of the page's frame that holds several things, main text, or
something else (menus, adverts, comments). A node's tag, names and text speak
for its state, and so does the state of its parent. Messages passed up and down
the tree give each node's exact chance of being main text.

The weights are fitted on labelled pages: those whose authors marked the main
text with ``article`` or ``main``. Each is also shown with these marks hidden, so
the model learns to do without them. The weights lean on starting values, which
hold where no labelled page says anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.tables import hashed_sample
from tradewind.llm.textarrays import small

TRAINING_PAGES = 400  # labelled pages used to fit the weights, at most
TRAINING_BYTES = 50_000  # longer pages aren't used for fitting

FRAME, MAIN, OTHER = range(3)

# Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Elements without readable text of their own.
UNREAD = frozenset("script style noscript template title iframe object svg canvas select textarea button datalist head".split())
# An opening tag ends an open element of the same row, unless one of the row's holders lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Words in ids, classes and roles that name parts around the main text, and such that name the main text.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted related reply replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar warning widget".split()
)
CONTENTS = frozenset("article articlebody body content entry main post prose story text".split())

_TAGS = {
    **dict.fromkeys(("nav", "menu"), "menu"),
    **dict.fromkeys(("aside", "footer", "form", "fieldset", "dialog", "header"), "around"),
    **dict.fromkeys(("article", "main"), "marked"),
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6", "p", "pre", "blockquote", "figure", "figcaption"), "prose"),
    **dict.fromkeys(("ul", "ol", "dl", "li", "dd", "dt", "table", "tbody", "thead", "tr", "td", "th"), "list"),
    **dict.fromkeys(("html", "body"), "page"),
    "#text": "text",
}
# Starting weight of each property of a node for the states frame, main text and other. A plain box says nothing.
START = {
    "menu": (0, 0, 8),
    "around": (0, 0, 8),
    "marked": (0, 8, 0),
    "prose": (-4, 2, 0),
    "list": (-4, 1, 0),
    "page": (8, 0, 0),
    "text": (-20, 1, 0),
    "named around": (0, 0, 8),
    "named contents": (1, 2, 0),
    "hidden": (0, 0, 12),
    "mostly links": (0, 0, 4),
    "long": (0, 1, 0),
    "sentence": (0, 1, 0),
    "rights": (0, 0, 3),
}
_FEATURES = {name: i for i, name in enumerate(START)}
# Starting weight of a node's state (column) under its parent's (row). Keeping the state stays free, so that
# boxes inside boxes change nothing.
_UNDER = ((0, -1, -1), (-8, 0, -3), (-12, -12, 0))
_LEAN = 0.1  # how strongly weights lean on their starting values


class Page(HTMLParser):
    """Nodes of one page: parent, features, and the text of text blocks, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent: list[int] = [-1]
        self.tag: list[str] = ["html"]
        self.flags: list[set[str]] = [set()]
        self.text: list[str | None] = [None]
        self.linked: list[int] = [0]
        self._open, self._unread, self._links = [0], [], 0
        self._parts: list[str] = []
        self._link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self._add("#text", set(), text, self._link_chars)
        self._parts, self._link_chars = [], 0

    def _add(self, tag: str, flags: set[str], text: str | None = None, linked: int = 0) -> None:
        self.parent.append(self._open[-1])
        self.tag.append(tag)
        self.flags.append(flags)
        self.text.append(text)
        self.linked.append(linked)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._unread = []
        if self._unread or tag in UNREAD:
            if tag in UNREAD:
                self._unread.append(tag)
            return
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._links = 1
        if tag not in BLOCKS:
            return
        self._end_block()
        if tag in ENDED_BY:
            row, holders = ENDED_BY[tag]
            for at in range(len(self._open) - 1, 0, -1):
                if self.tag[self._open[at]] in holders:
                    break
                if self.tag[self._open[at]] in row:
                    del self._open[at:]
                    break
        if self.tag[self._open[-1]] == "p":
            self._open.pop()
        if tag in ("html", "hr"):
            return
        self._add(tag, self._names(attrs))
        self._open.append(len(self.parent) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if tag in self._unread:
                del self._unread[len(self._unread) - 1 - self._unread[::-1].index(tag) :]
            return
        if tag == "a":
            self._links = 0
        if tag in BLOCKS:
            self._end_block()
            for at in range(len(self._open) - 1, 0, -1):
                if self.tag[self._open[at]] == tag:
                    del self._open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            if self._links:
                self._link_chars += len(data)

    @staticmethod
    def _names(attrs: list) -> set[str]:
        flags = set()
        for key, value in attrs:
            if key in ("id", "class", "role"):
                words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value or "").lower()))
                if words & SURROUNDINGS:
                    flags.add("named around")
                elif words & CONTENTS:
                    flags.add("named contents")
            elif key == "hidden" or (key == "aria-hidden" and value == "true"):
                flags.add("hidden")
            elif key == "style" and re.search(r"display\s*:\s*none", value or ""):
                flags.add("hidden")
        return flags

    def features(self) -> np.ndarray:
        """Node by feature, 0 or 1; a node's text is that of everything under it."""
        n = len(self.parent)
        chars = [len(t) if t else 0 for t in self.text]
        linked = self.linked[:]
        for i in range(n - 1, 0, -1):
            chars[self.parent[i]] += chars[i]
            linked[self.parent[i]] += linked[i]
        out = np.zeros((n, len(START)))
        marked = [False] * n
        for i, tag in enumerate(self.tag):
            above = i > 0 and marked[self.parent[i]]
            marked[i] = above or tag in ("article", "main")
            # A header inside the article holds its title.
            names = set(self.flags[i])
            if tag in _TAGS and not (tag == "header" and above):
                names.add(_TAGS[tag])
            if 2 * linked[i] > chars[i]:
                names.add("mostly links")
            if chars[i] >= 80:
                names.add("long")
            if self.text[i] and self.text[i][-1] in ".!?…":
                names.add("sentence")
            if self.text[i] and re.match("©|copyright ", self.text[i], re.IGNORECASE):
                names.add("rights")
            for name in names:
                out[i, _FEATURES[name]] = 1
        return out


class Forest:
    """The trees of many pages, by level, for passing messages in all of them at once."""

    def __init__(self, parents: list[np.ndarray]):
        """``parents`` of each page's nodes; a parent comes before its children, the root has -1."""
        sizes = np.array([len(p) for p in parents], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat(self.first[:-1], sizes)
        own = np.concatenate(parents) if parents else np.zeros(0, dtype=np.int64)
        self.parent = np.where(own < 0, -1, own + shift)
        self.levels, depth = [], np.zeros(len(own), dtype=np.int64)
        nodes = np.flatnonzero(self.parent >= 0)
        above = self.parent.copy()
        while len(nodes):
            depth[nodes] += 1
            above[nodes] = self.parent[above[nodes]]
            nodes = nodes[above[nodes] >= 0]
        order = np.argsort(depth, kind="stable")
        ends = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
        self.levels = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def marginals(self, own: np.ndarray, under: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each state of each node, and of each pair of a parent's state and the node's."""
        up = own.copy()
        sent = np.zeros_like(own)
        for nodes in reversed(self.levels):
            sent[nodes] = _log_sum(under[None] + up[nodes][:, None, :], 2)
            for state in range(3):
                up[:, state] += np.bincount(self.parent[nodes], sent[nodes, state], len(own))
        belief = up.copy()
        pairs = np.zeros((len(own), 3, 3))
        for nodes in self.levels:
            # What the parent believes without this child's message.
            rest = belief[self.parent[nodes]] - sent[nodes]
            joint = rest[:, :, None] + under[None] + up[nodes][:, None, :]
            belief[nodes] = _log_sum(joint, 1)
            pairs[nodes] = np.exp(joint - _log_sum(joint.reshape(-1, 9), 1)[:, None, None])
        return np.exp(belief - _log_sum(belief, 1)[:, None]), pairs


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def start_weights() -> tuple[np.ndarray, np.ndarray]:
    return np.array(list(START.values()), dtype=float), np.array(_UNDER, dtype=float)


def marked_states(page: Page) -> np.ndarray | None:
    """States of the nodes of a page whose main text is marked; none for other pages."""
    n = len(page.parent)
    around = {_FEATURES["menu"], _FEATURES["around"], _FEATURES["named around"], _FEATURES["hidden"]}
    features = page.features()
    inside, holds = [False] * n, [False] * n
    for i in range(1, n):
        inside[i] = inside[page.parent[i]] or page.tag[i] in ("article", "main")
    for i in range(n - 1, 0, -1):
        holds[page.parent[i]] |= holds[i] or inside[i]
    if not any(inside) or all(t is None or inside[i] for i, t in enumerate(page.text)):
        return None
    state = np.full(n, OTHER)
    for i in range(n):
        if inside[i]:
            above = page.parent[i]
            surrounding = features[i, list(around)].any() or (inside[above] and state[above] == OTHER)
            state[i] = OTHER if surrounding else MAIN
        elif holds[i]:
            state[i] = FRAME
    return state


def _without_marks(page: Page, features: np.ndarray, state: np.ndarray) -> Iterator[tuple]:
    """The page as it is, with its marks read as plain boxes, and with its marked elements taken out."""
    parent = np.array(page.parent)
    yield parent, features, state
    plain = features.copy()
    for name in ("marked", "menu", "around", "named contents"):
        plain[:, _FEATURES[name]] = 0
    yield parent, plain, state
    gone = features[:, _FEATURES["marked"]] > 0
    above = parent.copy()
    for i in range(1, len(above)):
        if gone[above[i]]:
            above[i] = above[above[i]]
    place = np.cumsum(~gone) - 1
    yield np.where(above < 0, -1, place[above])[~gone], features[~gone], state[~gone]


def fit_weights(htmls: list[str], steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the labelled pages' states, leaning on the starting weights."""
    start = start_weights()
    parents, features, states = [], [], []
    for html in htmls:
        page = Page(html)
        if (state := marked_states(page)) is not None:
            for parent, seen, wanted in _without_marks(page, page.features(), state):
                parents.append(parent)
                features.append(seen)
                states.append(wanted)
    if not parents:
        return start
    trees, x, y = Forest(parents), np.concatenate(features), np.concatenate(states)
    known = np.eye(3)[y]
    children = np.flatnonzero(trees.parent >= 0)
    seen_pairs = np.einsum("ni,nj->ij", known[trees.parent[children]], known[children])
    own, under = start[0].copy(), start[1].copy()
    speed = [np.zeros_like(own), np.zeros_like(under)]
    for _ in range(steps):
        node, pair = trees.marginals(x @ own, under)
        slopes = (
            x.T @ (known - node) / len(parents) - _LEAN * (own - start[0]),
            ((seen_pairs - pair[children].sum(axis=0)) / len(parents) - _LEAN * (under - start[1])) * (1 - np.eye(3)),
        )
        for i, (weights, slope) in enumerate(zip((own, under), slopes, strict=True)):
            speed[i] = 0.8 * speed[i] + 0.05 * slope
            weights += speed[i]
    return own, under


def fit_pages(pages: DataFrame, most: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``most`` pages that mark their main text, chosen by a hash of the page."""
    labelled = pages.where(F.octet_length("html") <= TRAINING_BYTES).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    return fit_weights([r["html"] for r in hashed_sample(labelled.select("html"), most, "html").collect()])


def main_texts(htmls: list[str | None], weights: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Blocks that are more likely main text than not, one per line."""
    pages = [Page(h or "") for h in htmls]
    trees = Forest([np.array(p.parent) for p in pages])
    if not pages:
        return []
    chance, _ = trees.marginals(np.concatenate([p.features() for p in pages]) @ weights[0], weights[1])
    out = []
    for page, at in zip(pages, trees.first, strict=False):
        out.append("\n".join(t for i, t in enumerate(page.text) if t and chance[at + i, MAIN] >= 0.5))
    return out


def extract_main_text(pages: DataFrame, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``pages`` with the main text of ``html`` in place of ``html`` as the column ``text``.

    Within a block, white space becomes one space; line breaks separate blocks.
    Null and empty pages, and pages without main text, get an empty text.
    Repeated rows stay repeated; a column ``text`` of the input is replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    given = pages.select(*kept, "html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = main_texts(batch.column("html").to_pylist(), weights)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return given.mapInArrow(extract, given.drop("html").withColumn("text", F.lit("")).schema)


def extract_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, with weights fitted on the table's own labelled pages."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, fit_pages(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
