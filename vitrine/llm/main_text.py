"""Main-text extraction with a tree-structured graphical model over the DOM.

Every block element is a variable: a frame around the article and other things, the
article, an extra piece such as a menu or a comment, or something inside one of
these two. Potentials tie each element to its parent, and to what is seen of it: its
tag, the words of its class, id and role, the length of its own text and the share
of links in it. Extra pieces may hang anywhere, so any number of them says nothing
against the text beside them.
Sum-product messages run from the leaves to the root and back, which gives each
element's exact marginal. All potentials are counts from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.labelled_pages import labelled_pages

LABELS = FRAME, MAIN, EXTRA, IN_MAIN, IN_EXTRA = range(5)
INSIDE = {IN_MAIN: IN_MAIN, IN_EXTRA: IN_MAIN}  # labels that share their counts
UNSEEN = 5e-4  # share of an observation that no element of a label has
RARE = 1e-4  # odds of neighbours that no labelled page has

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z][^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never page text: plain text up to their closing tag, or markup like any other.
RAW = {"script", "style", "noscript", "title", "textarea", "iframe"}
HIDDEN = {"template", "svg", "select", "button"}
#: Elements that run inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr br img input picture source audio video".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind ends, and where the search for them stops.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass
class Element:
    """A block element: where it hangs, what names it, its own text's size and part of it in links."""

    tag: str
    parent: int
    names: str = ""
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element and text, in page order


def parse(html: str) -> Page:
    """Read a page leniently: unclosed elements end where the next block or their parent does."""
    page, pieces = Page(), []
    stack: list[tuple[str, int]] = [("body", 0)]  # what is hidden has no element, but -1
    links = 0

    def end_block() -> None:
        while stack[-1][1] < 0:
            stack.pop()
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                page.blocks.append((stack[-1][1], text))
                page.elements[stack[-1][1]].chars += len(text)
            pieces.clear()

    def add(text: str) -> None:
        if stack[-1][1] < 0:
            return
        pieces.append(text)
        if links:
            page.elements[stack[-1][1]].linked += len(text)

    at = 0
    while match := _MARKUP.search(html, at):
        if match.start() > at:
            add(html[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag, hidden, empty = match[2].lower(), stack[-1][1] < 0, match[3].endswith("/")
        if tag in ("html", "head", "body"):  # there is one body, whether or not the page says so
            page.elements[0].names += match[3] if tag == "body" else ""
            continue
        if tag in INLINE:
            if hidden:
                continue
            if tag == "a":
                links = 0 if match[1] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and stack[depth][1] >= 0:  # also ends what is hidden and still open in it
                end_block()
                hidden = False
            if depth:
                del stack[depth:]
            if not hidden:
                links = 0
            continue
        if tag in RAW and not (hidden and empty):
            close = re.compile(f"</{re.escape(tag)}(?=[\\s>/])[^>]*>?", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
            continue
        if hidden or tag in HIDDEN:
            if not empty and tag not in VOID:
                stack.append((tag, -1))
            continue
        end_block()
        links = 0
        ends, stops = _ENDS.get(tag, ({"p"}, {"td", "th", "li", "table", "button"}))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ends:
                del stack[depth:]
                break
            if stack[depth][0] in stops:
                break
        if tag not in VOID:
            page.elements.append(Element(tag, stack[-1][1], match[3]))
            stack.append((tag, len(page.elements) - 1))
    add(html[at:])
    end_block()
    return page


def observations(element: Element) -> list[str]:
    """What the model sees of an element: its tag and text, and the words that name it."""
    seen = [f"<{element.tag}>"]
    if element.chars:
        seen[0] += f" text {min(2, element.chars // 80)}, links {min(2, 3 * element.linked // element.chars)}"
    words = {word.lower() for groups in _NAMES.findall(element.names) for word in _NAME_WORD.findall("".join(groups))}
    return seen + sorted(words or {f"<{element.tag}> without name"})


@dataclass
class PageModel:
    """Log likelihoods of each observation by label, and the odds of a label given the parent's."""

    body: list[float]  # odds of the body's label
    evidence: dict[str, list[float]]
    child: list[list[float]]  # child[parent's label][own label]

    def likelihoods(self, element: Element) -> list[float]:
        """How well each label explains the element, 1 for the best one."""
        total = [0.0] * len(LABELS)
        for seen in observations(element):  # a tag alone stands in for one that never came up with such a text
            logs = self.evidence.get(seen) or self.evidence.get(seen.split(" ", 1)[0])
            if logs:
                total = [t + x for t, x in zip(total, logs)]
        best = max(total)
        return [math.exp(max(-60.0, t - best)) for t in total]

    def marginals(self, elements: list[Element]) -> list[float]:
        """The probability of each element to belong to the article.

        Children follow their parents in ``elements``, so one backward sweep
        sends all upward messages and one forward sweep all downward ones.
        """
        belief = [self.likelihoods(element) for element in elements]
        belief[0] = list(map(mul, belief[0], self.body))
        up, into = [[1.0] * len(LABELS)] * len(elements), list(zip(*self.child))
        for i in range(len(elements) - 1, 0, -1):
            own, parent = belief[i], elements[i].parent
            up[i] = message = [sum(map(mul, row, own)) for row in self.child]
            belief[parent] = _normalised(map(mul, belief[parent], message))
        belief[0] = _normalised(belief[0])
        for i in range(1, len(elements)):
            without = [b / m for b, m in zip(belief[elements[i].parent], up[i])]  # the parent's belief but for this child
            belief[i] = _normalised([b * sum(map(mul, column, without)) for b, column in zip(belief[i], into)])
        return [b[MAIN] + b[IN_MAIN] for b in belief]


def _normalised(values: Iterable[float]) -> list[float]:
    values = list(values)
    total = sum(values)
    return [v / total for v in values]


def labels_of(elements: list[Element]) -> list[int]:
    """The true labels of a page whose elements carry ``data-main`` and ``data-other`` (see ``labelled_pages``)."""
    holds_main = ["data-main" in e.names for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        holds_main[elements[i].parent] |= holds_main[i]
    found: list[int] = []
    for element, holds in zip(elements, holds_main):
        parent = found[element.parent] if found else FRAME
        if parent == FRAME:
            found.append(MAIN if "data-main" in element.names else FRAME if holds else EXTRA)
        elif parent in (MAIN, IN_MAIN):
            found.append(EXTRA if "data-other" in element.names else IN_MAIN)
        else:
            found.append(EXTRA if _NAMES.search(element.names) else IN_EXTRA)
    return found


def train(pages: Iterable[str]) -> PageModel:
    """Count potentials over labelled pages.

    The insides of articles and of extra pieces share their counts, so that what a
    piece is depends on its outermost element and not on how much stands in it.
    """
    seen: dict[str, Counter] = defaultdict(Counter)
    labels, bodies = Counter(), Counter()
    for html in pages:
        elements = parse(html).elements
        found = labels_of(elements)
        bodies[found[0]] += 1
        for element, own in zip(elements, found):
            own = INSIDE.get(own, own)
            labels[own] += 1
            for observation in {*observations(element), f"<{element.tag}>"}:
                seen[observation][own] += 1
    alike = [INSIDE.get(y, y) for y in LABELS]
    evidence = {x: [math.log(counts[y] / max(1, labels[y]) + UNSEEN) for y in alike] for x, counts in seen.items()}
    extra = labels[EXTRA] / labels.total()
    child = [[0.0] * len(LABELS) for _ in LABELS]
    for parent, row in enumerate(child):
        row[EXTRA] = extra
        if parent == FRAME:
            row[FRAME] = row[MAIN] = (1 - extra) / 2
        else:
            row[IN_MAIN if parent in (MAIN, IN_MAIN) else IN_EXTRA] = 1 - extra
    child = [_normalised(x + RARE for x in row) for row in child]
    return PageModel(_normalised(bodies[y] + RARE for y in LABELS), evidence, child)


def main_text(html: str | None, model: PageModel) -> str:
    """The article's text: blocks in page order, two line breaks between them."""
    page = parse(html or "")
    chance = model.marginals(page.elements)
    return "\n\n".join(text for element, text in page.blocks if chance[element] > 0.5)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """One row per page with the text of its article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out; character references are decoded and white space in a
    block becomes one space. A null or empty page, or one without an article,
    has an empty text. Rows are independent, repeated ones too; other columns are ignored.
    An empty table gives no rows.

    Columns: page_id, url, text, n_chars (code points).
    """
    model = model or train(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
