"""The main text of web pages by a graphical model over the page's element tree.

Every block element is a node that either belongs to the article (or encloses
it) or does not. A potential between parent and child says how likely a child
with its tag and names is to stand in its parent, so that an article speaks for all that encloses
it. Messages passed up from the leaves and down from the root give each node's marginal.
The potentials are counted on made-up labelled pages, and on a sample of the given pages
that mark their article themselves; both are also learned inside wrappers of many names.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.labelled_pages import PAGES, WRAPPERS
from airtally.sources.tables import read_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is never shown as text.
SILENT = {"script", "style", "title", "template", "noscript", "iframe", "textarea", "select", "svg", "object", "button"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
# A start tag also ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


# Names such as has-sidebar tell what else is on the page, not what the element is.
ELSEWHERE = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+")
LISTS = {"ul", "ol", "li"}
# Pages with an article or main element that are learned from, about.
SAMPLE = 200


class Node:
    __slots__ = ("parent", "tag", "names", "label", "words", "linked")

    def __init__(self, parent: int, tag: str, names: str, label: int):
        self.parent, self.tag, self.names, self.label, self.words, self.linked = parent, tag, names, label, 0, 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents before children, and the texts between block
    boundaries in page order, each with its element. Unclosed and stray tags are tolerated."""
    nodes, open_nodes, blocks = [Node(-1, "#page", "", 1)], [0], []
    pieces: list[str] = []
    linked, in_link, at, head = 0, False, 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            node = nodes[open_nodes[-1]]
            node.words += len(text)
            node.linked += linked
            blocks.append((open_nodes[-1], text))
        pieces.clear()
        linked = 0

    while found := MARKUP.match(page, at):
        at = found.end()
        tag = found["tag"]
        if tag is None:
            piece = found[0]
            if piece[0] != "<" or piece == "<":
                if not head:
                    pieces.append(piece)
                    linked += len(piece) if in_link else 0
            continue
        tag, ending = tag.lower(), bool(found["end"])
        if tag in SILENT:
            if not ending and not found[0].endswith("/>"):
                close = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if tag == "head":
            head = not ending
            continue
        if tag in INLINE:
            in_link = (not ending) if tag == "a" else in_link
            continue
        if tag in VOID:
            pieces.append(" ")
            continue
        head = head and tag != "body"
        flush()
        in_link = False
        if ending:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[depth]].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if nodes[open_nodes[-1]].tag == "p" or nodes[open_nodes[-1]].tag in ENDS.get(tag, ()):
            open_nodes.pop()
        parent = open_nodes[-1]
        values = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(found["more"])} if found["more"] else {}
        label = 0 if values.pop("data-main", "") == "0" else nodes[parent].label
        nodes.append(Node(parent, tag, " ".join(values.values()).lower(), label))
        open_nodes.append(len(nodes) - 1)
    flush()
    return nodes, blocks


def label_by_elements(nodes: list[Node]) -> bool:
    """Label a page by its own article elements, or else main elements; False if it has none."""
    tags = {node.tag for node in nodes}
    mark = next((tag for tag in ("article", "main") if tag in tags), None)
    for node in nodes:
        inside = node.parent >= 0 and nodes[node.parent].label
        node.label = int(node.tag == mark or bool(inside) and node.tag not in ("nav", "aside", "form", "footer"))
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i].label and nodes[i].tag == mark:
            while i >= 0:
                nodes[i].label, i = 1, nodes[i].parent
    return mark is not None


def wrapped(nodes: list[Node], names: list[str]) -> list[Node]:
    """The elements of a page with one more div for each of ``names`` around all that its body holds."""
    body = next((i for i, node in enumerate(nodes) if node.tag == "body"), 0)
    added = [Node(body if not k else body + k, "div", name, 1) for k, name in enumerate(names)]
    moved = []
    for node in nodes[body + 1:]:
        parent = body + len(names) if node.parent == body else node.parent + len(names) * (node.parent > body)
        moved.append(Node(parent, node.tag, node.names, node.label))
        moved[-1].words, moved[-1].linked = node.words, node.linked
    return nodes[:body + 1] + added + moved


class ContentModel:
    """Potentials counted on labelled pages: of a child's state and what is seen
    of it given its parent's state, and of link-heavy text given the state.
    ``own`` holds pages labelled by their own elements; together they weigh as much as ``pages``."""

    def __init__(self, pages: list[str], own: list[str] = (), smoothing: float = 0.1):
        self.pairs, self.seen, self.smoothing = Counter(), Counter(), smoothing
        self.known: set[str] = set()
        links = Counter()
        examples = [(parse(page)[0], 1.0) for page in pages]
        marked = [nodes for nodes in (parse(page)[0] for page in own) if label_by_elements(nodes)]
        examples += [(nodes, len(pages) / len(marked)) for nodes in marked]
        for nodes, _ in examples:
            self.known.update(sign for node in nodes for sign in self.signs(node.tag, node.names))
        self.known.update("." + word for name in WRAPPERS for word in re.findall(r"[a-z]+", name))
        self.known.add(".unnamed")
        for k, (nodes, weight) in enumerate(examples):
            for depth in range(4):
                names = [WRAPPERS[(7 * k + 3 * depth + i) % len(WRAPPERS)] for i in range(depth)]
                for node in (page := wrapped(nodes, names))[1:]:
                    pair = (page[node.parent].label, node.label)
                    self.pairs[pair] += weight
                    for sign in self.observed(node.tag, node.names):
                        self.seen[pair, sign] += weight
                    links[node.label, 2 * node.linked > node.words] += weight * (node.words > 0)
        self.links = {linked: [(links[y, linked] + smoothing) / (links[y, True] + links[y, False] + 2 * smoothing) for y in (0, 1)]
                      for linked in (True, False)}
        self.kept: dict[tuple[str, str], tuple] = {}

    @staticmethod
    def signs(tag: str, names: str) -> list[str]:
        return ["<" + tag, *("." + n for n in sorted(set(re.findall(r"[a-z]+", ELSEWHERE.sub(" ", names)))))]

    def observed(self, tag: str, names: str) -> list[str]:
        """What is seen of an element: its tag and the known words of its class, id and role."""
        found = [sign for sign in self.signs(tag, names) if sign in self.known]
        return found if any(sign[0] == "." for sign in found) else [*found, ".unnamed"]

    def potential(self, tag: str, names: str) -> tuple[tuple[float, float], tuple[float, float]]:
        """How likely such a child in each state (columns) is in a parent of each state (rows), up to a common factor."""
        if (tag, names) not in self.kept:
            if len(self.kept) > 100_000:
                self.kept.clear()
            signs, table = self.observed(tag, names), []
            for parent, child in ((0, 0), (1, 0), (1, 1)):
                n = self.pairs[parent, child] + self.smoothing
                table.append(log(n / (self.pairs[parent, 0] + self.pairs[parent, 1] + 2 * self.smoothing))
                             + sum(log((self.seen[(parent, child), o] + self.smoothing) / (n + self.smoothing)) for o in signs))
            most = max(table)
            outside, left, inside = (exp(max(x - most, -14.0)) for x in table)
            # Nothing inside an element that is not part of the article belongs to it.
            rows = ((outside, 1e-6 * inside), (left, inside))
            # Menus and articles both have lists: a list without names follows what encloses it and says nothing about it.
            self.kept[tag, names] = tuple((a / (a + b), b / (a + b)) for a, b in rows) if tag in LISTS and not names else rows
        return self.kept[tag, names]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of each node to belong to the article, by sum-product."""
        n = len(nodes)
        tables = [((0.0, 1.0),) * 2, *(self.potential(node.tag, node.names) for node in nodes[1:])]
        # Siblings share one vote on links, so that a long list does not outweigh all else.
        siblings = Counter(node.parent for node in nodes if node.words)
        # An article may consist of links, such as a list of references.
        marked = [False] * n
        for i, node in enumerate(nodes):
            marked[i] = node.tag == "article" or node.parent >= 0 and marked[node.parent]
        below = []
        for i, node in enumerate(nodes):
            vote = self.links[2 * node.linked > node.words] if node.words and not marked[i] else (1.0, 1.0)
            below.append([v ** (1 / max(1, siblings[node.parent])) for v in vote])
        # So do siblings that look alike on what encloses them.
        alike = Counter((node.parent, node.tag, node.names) for node in nodes)
        up: list = [None] * n
        for i in range(n - 1, 0, -1):
            t, b, over = tables[i], below[i], below[nodes[i].parent]
            share = 1 / alike[nodes[i].parent, nodes[i].tag, nodes[i].names]
            up[i] = tuple((t[y][0] * b[0] + t[y][1] * b[1]) ** share for y in (0, 1))
            a, c = over[0] * up[i][0], over[1] * up[i][1]
            over[0], over[1] = a / (a + c), c / (a + c)
        out = [1.0] * n
        down: list = [(0.0, 1.0)] * n  # the page itself encloses the article
        for i in range(1, n):
            p, t = nodes[i].parent, tables[i]
            # What the parent knows without this child.
            a, c = (down[p][y] * below[p][y] / up[i][y] for y in (0, 1))
            d0, d1 = a * t[0][0] + c * t[1][0], a * t[0][1] + c * t[1][1]
            down[i] = (d0 / (d0 + d1), d1 / (d0 + d1))
            x, y = down[i][0] * below[i][0], down[i][1] * below[i][1]
            out[i] = y / (x + y)
        return out

    def main_text(self, page: str | None) -> str:
        """The article's blocks in page order, joined by blank lines."""
        nodes, blocks = parse(page or "")
        share = self.marginals(nodes)
        return "\n\n".join(text for node, text in blocks if share[node] > 0.5)


def with_main_text(pages: DataFrame, labelled: list[str] = PAGES, markup: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; empty for null pages
    and pages without an article. Other columns pass unchanged. ``labelled``
    holds training pages (see ``labelled_pages``); about SAMPLE of the given pages that have
    an article or main element, picked by hash, are learned from as well."""
    marked = pages.select(markup).where(F.col(markup).rlike(r"(?i)<(article|main)[\s>]"))
    part = SAMPLE / max(SAMPLE, marked.count())
    own = marked.where(F.pmod(F.xxhash64(markup), F.lit(1 << 30)) < int(part * (1 << 30))).collect()
    model = ContentModel(labelled, sorted(r[0] for r in own))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield pd.Series([model.main_text(page) for page in found], dtype="object")

    return pages.withColumn(name, extract(F.col(markup)))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
