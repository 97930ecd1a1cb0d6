"""The main text of web pages, by a tree-structured graphical model over their elements.

Every block element and every run of text of a page is a node that is content or not. A node's
features (its tag, the words of its class and id; a text's length and links) speak for one or
the other, and parent-child potentials tie it to the element around it. Sum-product messages
upward and then downward through the tree give each node's exact marginal. All weights are
learned from labelled pages by maximum likelihood, with the same messages.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.workers import ship

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-main="(\w+)"')
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("template noscript select datalist button object svg math audio video canvas".split())
#: Elements that hold no tags, so that only their own end tag ends them.
_RAW = frozenset("script style title textarea iframe".split())
#: Their tags may be left out, so they say nothing about what follows.
_IMPLIED = frozenset("html head body".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: An opening tag closes an open element of the second kind, as the end tag may be left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Keeps a page as a whole from being content, however little stands around its article.
OUTSIDE = -50.0
#: Nodes of text, of elements and at the top of the page have parent-child potentials of their own.
KINDS = 3
Model = tuple[dict[str, int], np.ndarray, np.ndarray]


def _marks(page: str) -> list[tuple[int, int, str, bool, str]]:
    """(start, end, tag, whether an end tag, attributes) of all markup; comments, scripts and the like have no tag."""
    found, at, endless = [], 0, set()
    for m in _MARKUP.finditer(page):
        if m.start() < at:
            continue
        at, tag = m.end(), (m[2] or "").lower()
        if tag in _RAW:
            end = None if m[1] or tag in endless else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif not m[1]:
                endless.add(tag)
                if tag in ("script", "style"):
                    at = len(page)
            tag = ""
        found.append((m.start(), at, tag, bool(m[1]), m[3] or ""))
    return found


def _hidden(marks: list[tuple[int, int, str, bool, str]]) -> dict[int, int]:
    """Where each hidden element ends, for those that end before the element around them does.

    The others lack an end tag. What follows them may be the article, so they hide nothing.
    """
    ends, inside, many = {}, [], Counter()
    for k, (_, _, tag, closing, attributes) in enumerate(marks):
        if not tag or tag in INLINE or tag in _EMPTY or tag in _IMPLIED:
            continue
        if not closing:
            if not attributes.endswith("/"):
                inside.append((tag, k))
                many[tag] += 1
        elif many[tag]:
            above = None
            while above != tag:
                above, start = inside.pop()
                many[above] -= 1
            if tag in HIDDEN:
                ends[start] = k
    return ends


class Tree:
    """Nodes of one page in page order: parent, depth, features, whether text, the text, the label."""

    def __init__(self, page: str) -> None:
        self.parent, self.depth, self.features = [-1], [0], [("tag page",)]
        self.text, self.label = [None], [0]
        self._open, self._run, self._linked, self._link = [("page", 0)], [], 0, False
        marks = _marks(page)
        ends, at, last = _hidden(marks), 0, -1
        for k, (start, end, tag, closing, attributes) in enumerate(marks):
            if k <= last:
                continue
            self._add(page[at:start])
            at = end
            if k in ends:
                last = ends[k]
                at = marks[last][1]
            elif tag in INLINE:
                if tag == "a":
                    self._link = not closing
                elif tag == "br":
                    self._run.append(" ")
            elif tag and tag not in HIDDEN and tag not in _IMPLIED:
                self._flush()
                self._end(tag) if closing else self._begin(tag, attributes)
        self._add(page[at:])
        self._flush()

    def _add(self, raw: str) -> None:
        self._run.append(raw)
        if self._link:
            self._linked += len(raw)

    def _flush(self) -> None:
        text = " ".join(entities.unescape("".join(self._run)).split())
        if text:
            size, tag = len(text), self._open[-1][0]
            self._node((f"length {min(size, 300).bit_length()}", f"links {4 * min(self._linked, size) // size}",
                        f"end {text[-1] in '.!?:;\"'}", f"in {tag}"), text)
        self._run, self._linked, self._link = [], 0, False

    def _node(self, features: tuple[str, ...], text: str | None) -> None:
        above = self._open[-1][1]
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.features.append(features)
        self.text.append(text)
        self.label.append(self.label[above])

    def _begin(self, tag: str, attributes: str) -> None:
        if self._open[-1][0] == "p":
            self._open.pop()
        elif self._open[-1][0] in _CLOSES.get(tag, ()):
            self._open.pop()
        names = {w.lower() for m in _ATTRIBUTE.finditer(attributes) for w in _NAME.findall(m[1] or m[2] or m[3] or "")} if attributes else ()
        self._node((f"tag {tag}", *(f"name {w.removesuffix('s')}" for w in sorted(names))), None)
        if label := _LABEL.search(attributes):
            self.label[-1] = int(label[1] == "yes")
        if tag not in _EMPTY and not attributes.endswith("/"):
            self._open.append((tag, len(self.parent) - 1))

    def _end(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                break


def _arrays(trees: list[Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, depth and kind of all nodes, numbered through all trees; kinds are elements, texts and whatever no element holds."""
    starts = np.cumsum([0, *(len(t.parent) for t in trees)])
    parent = np.concatenate([np.array(t.parent) + s for t, s in zip(trees, starts, strict=False)])
    depth = np.concatenate([np.array(t.depth) for t in trees])
    text = np.concatenate([np.array([x is not None for x in t.text], dtype=np.int64) for t in trees])
    return parent, depth, np.where(depth == 1, 2, text)


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(*np.moveaxis(x, axis, 0))


def marginals(own: np.ndarray, pair: np.ndarray, parent: np.ndarray, depth: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact probabilities of each node's two states, and of each (parent, child) pair of states.

    ``own`` holds the nodes' log potentials and ``pair`` those of parent and child, by the child's kind.
    """
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]
    below, up, down = own.copy(), np.zeros_like(own), np.zeros_like(own)
    for at in reversed(levels):
        up[at] = _total(pair[kind[at]] + below[at][:, None, :], 2)
        np.add.at(below, parent[at], up[at])
    joint = np.zeros((len(own), 2, 2))
    for at in levels:
        rest = below[parent[at]] + down[parent[at]] - up[at]
        both = pair[kind[at]] + rest[:, :, None]
        down[at] = _total(both, 1)
        joint[at] = both + below[at][:, None, :]
    belief = below + down
    belief = np.exp(belief - _total(belief, 1)[:, None])
    joint = np.exp(joint - _total(_total(joint, 2), 1)[:, None, None])
    return belief, joint


def train(pages: list[str], steps: int = 250, decay: float = 1e-6) -> Model:
    """Weights of features and parent-child potentials that make the labels of ``pages`` likeliest.

    ``data-main="yes"`` on an element marks it and all below it as content, until a ``no``.
    """
    trees = [Tree(p) for p in pages]
    parent, depth, kind = _arrays(trees)
    names: dict[str, int] = {}
    rows, columns = zip(*((k, names.setdefault(f, len(names))) for k, fs in enumerate(f for t in trees for f in t.features) for f in fs), strict=True)
    rows, columns = np.array(rows), np.array(columns)
    truth = np.concatenate([t.label for t in trees])
    child = depth > 0
    weights, pair = np.zeros(len(names)), np.zeros((KINDS, 2, 2))
    seen = np.zeros_like(pair)
    np.add.at(seen, (kind[child], truth[parent[child]], truth[child]), 1)
    moments = [np.zeros(len(names) + pair.size), np.zeros(len(names) + pair.size)]
    for step in range(1, steps + 1):
        own = np.zeros((len(parent), 2))
        own[:, 1] = np.bincount(rows, weights[columns], len(parent)) + OUTSIDE * ~child
        belief, joint = marginals(own, pair, parent, depth, kind)
        expected = np.stack([joint[child & (kind == k)].sum(axis=0) for k in range(KINDS)])
        slope = np.concatenate([np.bincount(columns, (truth - belief[:, 1])[rows], len(names)), (seen - expected).ravel()]) / len(parent)
        slope -= decay * np.concatenate([weights, pair.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]  # Adam
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, pair = weights + move[: -pair.size], pair + move[-pair.size :].reshape(pair.shape)
    return names, weights, pair


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """Main text of each page: its content blocks in page order, with an empty line between."""
    names, weights, pair = model
    trees = [Tree(p or "") for p in pages]
    if not trees:
        return []
    parent, depth, kind = _arrays(trees)
    known: dict[tuple[str, ...], float] = {}
    score = lambda fs: known[fs] if fs in known else known.setdefault(fs, float(sum(weights[names[f]] for f in fs if f in names)))
    own = np.zeros((len(parent), 2))
    own[:, 1] = [score(fs) for t in trees for fs in t.features] + OUTSIDE * (depth == 0)
    content = (marginals(own, pair, parent, depth, kind)[0][:, 1] > 0.5).tolist()
    texts, at = [], 0
    for t in trees:
        texts.append("\n\n".join(x for x, keep in zip(t.text, content[at : at + len(t.text)], strict=True) if x and keep))
        at += len(t.text)
    return texts


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text``, the page's main text, for each row: (page_id, url, text).

    Character references are decoded and white space within a block is one space. Null and empty
    pages, and pages without an article, have an empty text. Repeated rows come back each, and
    other columns are ignored.
    """
    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        found: list[str] = []
        for start in range(0, len(column), 128):
            found += main_texts(column[start : start + 128].to_pylist(), model)
        return pa.array(found, pa.string())

    return pages.select("page_id", "url", texts(F.col("html")).alias("text"))


ship(__name__)
