"""Main text of web pages by a tree-structured graphical model over the DOM.

Each element is content or not. A child's label depends on its parent's and on the kind
of element; what the element looks like (words in its id and class, share of text in
links, length of text) depends on its own label. Both tables are counts over labelled
pages. Sum-product messages, once up and once down the tree, give each element's exact
probability of being content, so that a page's structure decides where single elements
are unclear.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is not part of a page's text.
SILENT = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "iframe", "svg", "object"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template"}
# Elements that can stand in a head; any other one ends it.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
WHOLE = {"#root", "html", "body"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that do not end a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
TEXT_BLOCKS = {"p", "li", "ul", "ol", "dl", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "tbody", "tr", "td", "th", "figcaption"}
SECTIONS = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
# Words in ids and classes that name parts around the main text, and the main text itself.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|login|menu|modal|nav\w*"
    r"|newsletter|notice|popup|promo\w*|related|reply|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
MAIN = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)
# The head of a story names it as a part of the text, not of the page around it.
STORY_HEAD = re.compile(r"\b(?:article|content|entry|main|post|story|text)[_-]+header\b", re.I)
# A quote opens a value only after an equals sign; a tag ends at the first > outside a value.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(?:id|class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLOSES_PARAGRAPH = TEXT_BLOCKS | SECTIONS | {"article", "section", "main", "div", "hr", "fieldset", "address", "details"}
MIN_LABELLED = 2_000


class Node:
    __slots__ = ("tag", "parent", "hint", "chars", "linked", "silent")

    def __init__(self, tag: str, parent: int, hint: str, silent: bool) -> None:
        self.tag, self.parent, self.hint, self.silent = tag, parent, hint, silent
        self.chars = self.linked = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order, each after its parent, and the texts between tags as (element, text).

    A text of ``\\n`` marks the edge of a block. Missing end tags, unknown tags and cut-off
    pages are read as far as they go.
    """
    nodes, texts, stack = [Node("#root", -1, "", False)], [], [0]
    at, end = 0, len(page)
    while at < end:
        start = page.find("<", at)
        match = TOKEN.match(page, start) if start >= 0 else None
        if start < 0 or match is None:
            stop = end if start < 0 else start + 1
            texts.append((stack[-1], page[at:stop]))
            at = stop
            continue
        if start > at:
            texts.append((stack[-1], page[at:start]))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in INLINE:
            texts.append((stack[-1], "\n"))
        if match[1]:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == tag:
                    del stack[k:]
                    break
            continue
        if nodes[stack[-1]].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in VOID:
            continue
        if tag in CLOSES_PARAGRAPH:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == "p" or (tag == "li" and nodes[stack[k]].tag == "li"):
                    del stack[k:]
                    break
                if nodes[stack[k]].tag not in INLINE:
                    break
        names = " ".join(a or b or c for a, b, c in NAMED.findall(match[3])) if match[3] else ""
        names = STORY_HEAD.sub("", names)
        hint = "around" if tag in SECTIONS or (names and AROUND.search(names)) else "main" if tag in ("article", "main") or (names and MAIN.search(names)) else ""
        nodes.append(Node(tag, stack[-1], hint, tag in SILENT or nodes[stack[-1]].silent))
        if match[3].endswith("/") and tag not in ("p", "div"):
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        stack.append(len(nodes) - 1)
    if not any(n.hint == "main" for n in nodes):
        for n in nodes:  # nothing marks the text, so it may stand anywhere on the page
            n.hint = "main" if n.tag in WHOLE else n.hint
    return nodes, texts


def measure(nodes: list[Node], texts: list[tuple[int, str]]) -> list[str]:
    """What each element looks like: hint, share of text in links, length of text below it.

    The length of single paragraphs says nothing, as they may be short anywhere, and counts as ``-``.
    """
    for i, text in texts:
        nodes[i].chars += len(text.strip())
    for n in nodes:
        if n.tag == "a":
            n.linked = n.chars
    for n in reversed(nodes):
        if n.parent >= 0 and not n.silent:
            up = nodes[n.parent]
            up.chars += n.chars
            up.linked += n.chars if n.tag == "a" else n.linked
    size = lambda n: "-" if _kind(n.tag) == "text" else min(4, n.chars.bit_length() // 2)
    return [f"{n.hint}|{min(2, int(3 * n.linked / n.chars)) if n.chars else 3}|{size(n)}" for n in nodes]


def measure_outside_articles(nodes: list[Node], texts: list[tuple[int, str]]) -> list[str]:
    """As :func:`measure`, but within an article neither links nor length say anything about an element.

    On a page that marks no main text, which may be short, length says nothing anywhere, and
    links nothing about the page as a whole.
    """
    looks, inside = measure(nodes, texts), []
    for i, n in enumerate(nodes):
        inside.append(n.tag == "article" or (n.parent >= 0 and inside[n.parent]))
        unmarked = nodes[0].hint == "main"
        if inside[i] or (unmarked and n.tag in WHOLE):
            looks[i] = f"{n.hint}|?|?"
        elif unmarked:
            looks[i] = looks[i].rpartition("|")[0] + "|?"
    return looks


def _kind(tag: str) -> str:
    return "text" if tag in TEXT_BLOCKS or tag in INLINE else "part" if tag in SECTIONS else "box"


def label_by_markup(nodes: list[Node]) -> list[int] | None:
    """Labels of a page that marks its own main text with ``<article>``; None for other pages."""
    if not any(n.tag == "article" for n in nodes):
        return None
    labels: list[int] = []
    for n in nodes:
        inside = n.tag == "article" or (n.parent >= 0 and labels[n.parent] == 1)
        labels.append(int(inside and n.hint != "around" and not n.silent))
    return labels


def page_counts(page: str) -> Counter:
    """A labelled page's part of the model's counts."""
    nodes, texts = parse(page)
    labels = label_by_markup(nodes)
    counts: Counter = Counter()
    if labels is not None:
        for n, look, y in zip(nodes, measure(nodes, texts), labels):
            for k, part in enumerate(look.split("|")):
                counts[f"look|{k}|{part}|{y}"] += 1
            if n.parent >= 0:
                counts[f"edge|{_kind(n.tag)}|{labels[n.parent]}|{y}"] += 1
    return counts


class ContentModel:
    """Log-potentials from counts, with mild priors where labelled pages show nothing."""

    def __init__(self, counts: dict[str, int]) -> None:
        self.edge: dict[tuple[str, int], tuple[float, float]] = {}
        for kind in ("text", "part", "box"):
            for up in (0, 1):
                # A text block or section seldom turns into content below something else.
                prior = {("box", 0): (4, 1), ("part", 0): (50, 1), ("part", 1): (4, 1)}.get((kind, up), (50, 1) if up == 0 else (1, 20))
                row = [counts.get(f"edge|{kind}|{up}|{y}", 0) + prior[y] for y in (0, 1)]
                self.edge[kind, up] = (math.log(row[0] / sum(row)), math.log(row[1] / sum(row)))
        self.totals = [sum(v for k, v in counts.items() if k.startswith("look|0|") and k.endswith(f"|{y}")) for y in (0, 1)]
        self.counts = counts
        self.looks: dict[str, tuple[float, float]] = {}

    def look(self, look: str) -> tuple[float, float]:
        if look not in self.looks:
            score = [0.0, 0.0]
            for k, part in enumerate(look.split("|")):
                if part == "?":
                    continue
                for y in (0, 1):
                    prior = {"around": (100, 1), "main": (1, 100)}.get(part, (5, 5))[y] if k == 0 else 5
                    score[y] += math.log((self.counts.get(f"look|{k}|{part}|{y}", 0) + prior) / (self.totals[y] + 200))
            self.looks[look] = (score[0], score[1])
        return self.looks[look]

    def marginals(self, nodes: list[Node], looks: list[str]) -> list[float]:
        """Probability of content for each element, by messages up and down the tree."""
        own = [list(self.look(x)) for x in looks]
        up: list[tuple[float, float]] = [(0.0, 0.0)] * len(nodes)
        edges = [self.edge[_kind(n.tag), 0] + self.edge[_kind(n.tag), 1] for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            e, (a, b) = edges[i], own[i]
            up[i] = (_add(e[0] + a, e[1] + b), _add(e[2] + a, e[3] + b))
            parent = own[nodes[i].parent]
            parent[0] += up[i][0]
            parent[1] += up[i][1]
        belief = [own[0]] + [[0.0, 0.0]] * (len(nodes) - 1)
        if nodes[0].hint != "main":
            own[0][1] -= 5.0  # the page as a whole is no content
        for i in range(1, len(nodes)):
            above, e = belief[nodes[i].parent], edges[i]
            zero, one = above[0] - up[i][0], above[1] - up[i][1]
            belief[i] = [own[i][0] + _add(zero + e[0], one + e[2]), own[i][1] + _add(zero + e[1], one + e[3])]
        return [1 / (1 + math.exp(min(700.0, max(-700.0, b[0] - b[1])))) for b in belief]


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def main_text(page: str, model: ContentModel) -> str:
    """Text of all elements that are likelier content than not, blocks joined by one space."""
    nodes, texts = parse(page)
    p = model.marginals(nodes, measure_outside_articles(nodes, texts))
    kept = "".join(text if text == "\n" else html.unescape(text) for i, text in texts if text == "\n" or (p[i] > 0.5 and not nodes[i].silent))
    return " ".join(kept.split())


def train(pages: DataFrame, max_pages: int = MIN_LABELLED) -> dict[str, int]:
    """Counts over up to ``max_pages`` pages that label their own main text, as the model needs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                total.update(page_counts(page.as_py()))
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(list(total.values()), pa.int64())], ["event", "n"])

    sample = pages.select(F.col("html").cast("string").alias("html")).where(F.col("html").contains("<article"))
    if max_pages:
        # Only hashes are sorted; the chosen pages are fetched after that, copies once.
        sample = sample.withColumn("h", F.xxhash64("html"))
        chosen = sample.select("h").distinct().orderBy("h").limit(max_pages)
        sample = sample.join(F.broadcast(chosen), "h", "left_semi").groupBy("h").agg(F.first("html").alias("html")).select("html")
    rows: Iterable = sample.mapInArrow(run, "event string, n long").groupBy("event").agg(F.sum("n").alias("n")).collect()
    return {r["event"]: r["n"] for r in rows}  # one entry for each event the model knows


def extract_main_text(pages: DataFrame, labelled: DataFrame | None = None, max_pages: int = MIN_LABELLED) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page of ``pages`` (``page_id, url, html``).

    The model is trained on a bounded sample of ``labelled`` (a column ``html``; by default
    the pages themselves) that mark their main text with ``<article>``. Character references
    are decoded and white space becomes single spaces. A null or empty page, or one without
    main text, gives an empty text. Further columns are ignored.
    """
    counts = train(pages if labelled is None else labelled, max_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContentModel(counts)
        for batch in batches:
            texts = [main_text(p.as_py() or "", model) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
