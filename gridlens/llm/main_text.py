"""Main text of web pages from a tree-structured graphical model.

A page is parsed into its tree of blocks.  Each block has a hidden state, main
text or not, with a potential from its own features and one that ties it to its
parent.  Sum-product messages go up the tree and down again and give each block's
exact marginal; the text of the blocks above one half is the result, so a short
paragraph is carried by the article around it and a comment list inside the
article is not.

The potentials are trained on labelled pages: elements marked ``data-main="1"``
or ``"0"``, which holds for everything below them.  A null or empty page, and one
without main text, gives the empty text.  Broken markup takes no longer than other
markup of its length.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.workers import prepare_workers

#: Elements inside a line of text; any other element is a block of its own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group closes.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
#: Blocks that cannot stand in a paragraph, so they close an open one.
_CLOSES_P = frozenset("address article aside blockquote details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                      "hr main menu nav ol p pre section table ul".split())
_SCOPES = frozenset("article aside body button div footer form header main nav section table td th".split())
#: Words in class, id or role that name the article, and those that name what stands around it.
MAIN_WORDS = frozenset("article articlebody body content entry main post postbody story text".split())
OTHER_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                        "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination paywall popup "
                        "promo promoted promotion recommended related replies reply respond search share sharing sidebar signup "
                        "social sponsor sponsored subscribe tags toolbar widget".split())
_PART = (
    r"(?P<text>[^<]+)|<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe{})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>?|<[a-zA-Z][^>]*(?P<cut>>|\Z)|(?P<sign><)")
#: A head is left out as a whole, but only where its end follows.
_BEFORE_HEAD_END, _AFTER_HEAD_END = (re.compile(_PART.format(head), re.S | re.I) for head in (r"|head(?=\s*>)", ""))
_HEAD_END = re.compile("</head", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MARK = re.compile(r"""\bdata-main\s*=\s*["']?([01])""")
_SPACE = re.compile(r"\s+")
FEATURES = ("always", "main element", "main word", "other element", "other word", "heading", "paragraph", "list", "form", "no text",
            "short text", "long text", "sentences", "mostly links")


def _parts(source: str) -> Iterator[re.Match]:
    """Texts, tags and what lies between them, in page order."""
    at, head_end = 0, max((m.start() for m in _HEAD_END.finditer(source)), default=0)
    if head_end:
        for part in _BEFORE_HEAD_END.finditer(source):
            if part.start() >= head_end:
                break
            yield part
            at = part.end()
    yield from _AFTER_HEAD_END.finditer(source, at)


class Page:
    """Blocks of a page in page order; parents come before their children.

    The parts of the body start trees of their own (parent -1): the body is neither main text nor not.
    """

    def __init__(self, source: str):
        self.parent, self.tags, self.attributes = [-1], ["html"], [""]
        self.texts: list[list] = []  # block, text, whether it is in a link
        # Open elements: tag, block, and the places of the innermost scope and of the innermost scope or list around them.
        stack, links, fresh = [("html", 0, 0, 0)], 0, True
        places = defaultdict(list)  # of the open elements of each tag

        def close(first: int) -> None:
            for tag, *_ in stack[first:]:
                places[tag].pop()
            del stack[first:]

        for part in _parts(source):
            kind = part.lastgroup
            if kind == "text" or kind == "sign":
                block = stack[-1][1]
                if fresh or self.texts[-1][0] != block:
                    self.texts.append([block, [], 0])
                    fresh = False
                self.texts[-1][1].append(part[0])
                if links:
                    self.texts[-1][2] += len(part[0])
                continue
            tag = part["tag"]
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                if not fresh:
                    self.texts[-1][1].append(" ")
            elif tag in INLINE:
                links = max(0, links + (-1 if part["end"] else 1)) if tag == "a" else links
            elif part["end"]:
                fresh = True
                if places[tag]:
                    close(places[tag][-1])
                    links = 0
            else:
                fresh = True
                if tag in VOID:
                    continue
                closes = {"p"} if tag in _CLOSES_P else _SIBLINGS.get(tag, ())
                first = max((places[other][-1] for other in closes if places[other]), default=0)
                if first and first >= stack[-1][3 if tag in _SIBLINGS else 2]:
                    close(first)
                self.parent.append(-1 if stack[-1][0] in ("html", "body") else stack[-1][1])
                self.tags.append(tag)
                self.attributes.append(part["attributes"])
                if not part["attributes"].endswith("/") or tag not in ("path", "use"):
                    place, (*_, scope, group) = len(stack), stack[-1]
                    places[tag].append(place)
                    stack.append((tag, len(self.tags) - 1, place if tag in _SCOPES else scope,
                                  place if tag in _SCOPES or tag in ("ul", "ol", "dl") else group))
        self.texts = [(block, _SPACE.sub(" ", html.unescape("".join(text))).strip(), linked) for block, text, linked in self.texts]

    def features(self) -> list[list[int]]:
        """Numbers of the features that each block has."""
        n = len(self.tags)
        length, linked, stops = [0] * n, [0] * n, [0] * n
        for block, text, in_links in self.texts:
            length[block] += len(text)
            linked[block] += in_links
            stops[block] += text.count(". ") + text.endswith((".", "!", "?", "…", "。"))
        rows = []
        for tag, attributes, size, in_links, ends in zip(self.tags, self.attributes, length, linked, stops):
            row = [0]
            if tag in ("article", "main"):
                row.append(1)
            elif tag in ("nav", "footer", "aside", "header", "menu", "dialog"):
                row.append(3)
            elif tag in ("form", "button", "select", "fieldset", "label"):
                row.append(8)
            elif tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
                row.append(5)
            elif tag in ("p", "blockquote", "pre", "figcaption", "td"):
                row.append(6)
            elif tag in ("li", "ul", "ol", "dl", "dt", "dd"):
                row.append(7)
            if attributes:
                names = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())}
                if names & OTHER_WORDS:
                    row.append(4)
                elif names & MAIN_WORDS:
                    row.append(2)
            row.append(9 if not size else 10 if size < 60 else 11)
            if ends:
                row.append(12)
            if in_links * 2 > size:
                row.append(13)
            rows.append(row)
        return rows

    def labels(self) -> list[int]:
        """The training label of each block: that of the nearest mark at or above it, else 0."""
        found = []
        for parent, attributes in zip(self.parent, self.attributes):
            mark = _MARK.search(attributes)
            found.append(int(mark[1]) if mark else found[parent] if parent >= 0 else 0)
        return found


def _sigmoid(x: float) -> float:
    return 1 / (1 + exp(-x)) if x >= 0 else exp(x) / (1 + exp(x))


def _pass(x: float, tie: tuple[float, float]) -> float:
    """Log-odds that a neighbour with log-odds ``x`` sends over a tie that rewards equal states 0 and 1."""
    off, on = tie
    return _soft(x + on) - _soft(x, off)


def _soft(x: float, y: float = 0.0) -> float:
    return max(x, y) + log1p(exp(-abs(x - y)))


class TreeModel:
    """Weights of the features and the ties between parent and child."""

    def __init__(self, weights: list[float], tie: tuple[float, float]):
        self.weights, self.tie = weights, tie

    def marginals(self, parent: list[int], rows: list[list[int]]) -> tuple[list[float], list[float]]:
        """Log-odds of each block given the whole page, and of each block without its parent's message."""
        own = [sum(map(self.weights.__getitem__, row)) for row in rows]
        sent = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            if parent[i] >= 0:
                sent[i] = _pass(own[i], self.tie)
                own[parent[i]] += sent[i]
        full = own[:]
        for i in range(1, len(own)):
            if parent[i] >= 0:
                full[i] += _pass(full[parent[i]] - sent[i], self.tie)
        return full, own

    def main_text(self, source: str) -> str:
        page = Page(source)
        full, _ = self.marginals(page.parent, page.features())
        return " ".join(text for block, text, _ in page.texts if text and full[block] > 0)


def train(pages: list[str], rounds: int = 400, rate: float = 0.3, decay: float = 0.0003) -> TreeModel:
    """Maximise the likelihood of the labels of ``pages`` by gradient steps with exact marginals."""
    data = [(p.parent, p.features(), p.labels()) for p in map(Page, pages)]
    n = sum(len(x[0]) for x in data) or 1
    weights, tie, speed = np.zeros(len(FEATURES)), np.zeros(2), np.full(len(FEATURES) + 2, 1e-6)
    for _ in range(rounds):
        model = TreeModel(weights.tolist(), tuple(tie.tolist()))
        step = np.zeros(len(FEATURES) + 2)
        for parent, rows, labels in data:
            full, own = model.marginals(parent, rows)
            for i, (row, label) in enumerate(zip(rows, labels)):
                step[row] += label - _sigmoid(full[i])
                if parent[i] >= 0:
                    up = full[parent[i]] - _pass(own[i], model.tie)
                    both, none = up + own[i] + model.tie[1], model.tie[0]
                    total = _soft(_soft(up, own[i]), _soft(both, none))
                    above = labels[parent[i]]
                    step[-2] += (not label and not above) - exp(none - total)
                    step[-1] += (label and above) - exp(both - total)
        step = step / n - decay * np.concatenate((weights, tie))
        speed += step ** 2
        move = rate * step / np.sqrt(speed)
        weights, tie = weights + move[:-2], tie + move[-2:]
    return TreeModel(weights.tolist(), tuple(tie.tolist()))


def extract(pages: DataFrame, model: TreeModel, html_col: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``into``."""
    prepare_workers(pages.sparkSession)

    def texts(sources: pa.Array) -> pa.Array:
        return pa.array([model.main_text(x.as_py() or "") for x in sources], pa.string())

    return pages.withColumn(into, F.arrow_udf(texts, "string")(html_col))
