"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with the path of open tags that leads to it. Text, punctuation and link text are
summed for each path, not for each block, so that a short paragraph shares the weight of the long ones beside it. The
ratios of a path are smoothed with those of its neighbours on the page, fused by multiplication, and compared with the
page's mean. Paths above a part of it are content. The content region is the article or main element around most of their
text, or else the smallest element around nearly all of it; short blocks in it, such as table cells, are kept too.

Elements made for something else (menus, forms, comments and the like) carry no weight at all. Where only a word such as
"related" speaks for that, the ratios decide. Time grows with the length of the page, however its tags are nested.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.common import prepare_workers, with_python

#: Elements whose content is not text, and elements without content.
RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on inside a block; all others begin and end one.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
#: Elements that never belong to an article's text.
ASIDE = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "form", "head", "header", "menu", "nav",
    "noscript", "object", "select", "svg", "template", "video",
}
#: Words in a class, id or role that mark such elements whatever their tag, and words that do so only if the ratios agree.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter overlay pager "
    "pagination popup replies sharing sidebar skip social sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
DOUBTFUL_WORDS = set("alert notice notices promo promotion recommended related reply respond search share".split())
#: Words that may stand beside them in one name: "site-header" is a header, "market-share" is no share button.
LAYOUT_WORDS = set(
    "area article articles bar block body bottom box button buttons column container content fixed form global group holder icon "
    "icons inner item items left link links list main message mobile module outer page panel post posts primary reader region right "
    "row secondary section site slot sticky stories text thread top unit user wp wrap wrapper".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An opening tag closes these when they are open: (tags, the elements beyond which nothing is closed).
_BLOCKS = "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
CLOSES = {tag: {"p"} for tag in _BLOCKS.split()} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
    "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"},
}
SCOPE = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "html", "aside", "nav", "form", "footer", "header", "select", "blockquote"}

_MARK = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?/][^>]*(?:>|\Z)", re.S)
#: The rest of a tag. A quotation mark opens a value only after an equals sign.
_MORE = re.compile(r"""((?:[^>=]++|=(?:\s*(?:"[^"]*"|'[^']*'))?)*+)>""")
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_POINTS = re.compile(r"[.,;:!?…。，、？！]")

#: Share of a path's own weight beside its neighbours', and the part of the page's mean weight that content reaches.
OWN_SHARE, LEAST_OF_MEAN = 0.8, 0.1
#: Share of the text on content paths that lies in the content region, and in an article or main element that is one.
REGION_SHARE, ARTICLE_SHARE = 0.9, 0.5


@dataclass(slots=True)
class Element:
    """An element with its place in the tree. ``path`` numbers the tag path; elements on equal paths share it."""

    tag: str
    parent: int
    path: int
    aside: bool
    doubtful: bool


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, and how much of it stands in links."""

    element: int
    text: str
    linked: int


def purpose(tag: str, more: str) -> tuple[bool, bool]:
    """Whether an element is surely, or perhaps, not part of an article."""
    if tag in ASIDE or _HIDDEN.search(more):
        return True, False
    doubtful = False
    if tag not in HEADINGS and tag not in ("html", "body", "main", "article"):
        for name in " ".join(v.strip("\"'") for v in _NAMED.findall(more)).split():
            words = {w.lower() for w in _WORD.findall(name) if len(w) > 1}
            if words <= ASIDE_WORDS | DOUBTFUL_WORDS | LAYOUT_WORDS:
                if words & ASIDE_WORDS:
                    return True, False
                doubtful = doubtful or bool(words & DOUBTFUL_WORDS)
    return False, doubtful


@dataclass
class Page:
    """A page's elements, each after its parent, and its blocks with text in order."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1, 0, False, False)])
    blocks: list[Block] = field(default_factory=list)


class _Reader:
    """The open elements while a page is read. Inline elements are not kept, but for the link that is open."""

    def __init__(self) -> None:
        self.page = Page()
        self.open = [0]
        self.places: dict[str, list[int]] = defaultdict(list)  # of open elements by tag, in ``open``
        self.scopes: list[dict[str, int]] = [{}]  # for each open scope the place of the first element of a tag
        self.paths: dict[tuple[int, str, bool], int] = {}
        self.parts: list[str] = []
        self.linked, self.link = 0, 0  # characters in links; number of elements open around the link, if any

    def add(self, text: str) -> None:
        self.parts.append(text)
        if self.link:
            self.linked += len(text)

    def end_block(self) -> None:
        if text := " ".join(html.unescape("".join(self.parts)).split()):
            self.page.blocks.append(Block(self.open[-1], text, self.linked))
        self.parts.clear()
        self.linked = 0

    def begin(self, tag: str, more: str) -> None:
        self.end_block()
        if closed := [self.scopes[-1][t] for t in CLOSES.get(tag, ()) if t in self.scopes[-1]]:
            self.close(min(closed))
        if tag in VOID:
            return
        parent = self.page.elements[self.open[-1]]
        aside, doubtful = purpose(tag, more)
        aside, doubtful = aside or parent.aside, doubtful or parent.doubtful
        path = self.paths.setdefault((parent.path, tag, doubtful), len(self.paths) + 1)
        self.scopes[-1].setdefault(tag, len(self.open))
        self.places[tag].append(len(self.open))
        self.page.elements.append(Element(tag, self.open[-1], path, aside, doubtful))
        self.open.append(len(self.page.elements) - 1)
        if tag in SCOPE:
            self.scopes.append({})

    def close(self, place: int) -> None:
        """Close the element at this place among the open ones, and all inside it."""
        self.end_block()
        while len(self.open) > place:
            tag = self.page.elements[self.open.pop()].tag
            self.places[tag].pop()
            if tag in SCOPE:
                self.scopes.pop()
            if self.scopes[-1].get(tag) == len(self.open):
                del self.scopes[-1][tag]
        if self.link > place:
            self.link = 0

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        elif self.places[tag]:
            self.close(self.places[tag][-1])


def read(page: str) -> Page:
    """Elements and blocks of a page. An unfinished tag at its end is dropped, as browsers do."""
    reader, at = _Reader(), 0
    while mark := _MARK.search(page, at):
        reader.add(page[at : mark.start()])
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        more = _MORE.match(page, at)
        if not more:
            at = len(page)
            break
        at = more.end()
        if mark[1]:
            reader.end(tag)
        elif tag == "br":
            reader.add(" ")
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            reader.link = len(reader.open)
        elif tag not in INLINE:
            reader.begin(tag, more[1])
    reader.add(page[at:])
    reader.end_block()
    return reader.page


def path_weights(page: Page, rest: list[Block]) -> tuple[dict[int, float], float, set[int]]:
    """The smoothed weight of every tag path, their mean over all text, and the paths that hold links only."""
    sums: dict[int, list[int]] = {}
    for b in rest:
        s = sums.setdefault(page.elements[b.element].path, [0, 0, 0, 0])
        for i, x in enumerate((1, len(b.text), len(_POINTS.findall(b.text)), min(b.linked, len(b.text)))):
            s[i] += x
    weight = {p: (chars / n) * (1 + points / n) * (1 - links / chars) for p, (n, chars, points, links) in sums.items()}
    paths = list(sums)  # in page order
    smooth = {}
    for i, p in enumerate(paths):
        near = [weight[q] for q in paths[max(0, i - 1) : i + 2] if q != p]
        smooth[p] = OWN_SHARE * weight[p] + (1 - OWN_SHARE) * (sum(near) / len(near) if near else weight[p])
    total = sum(s[1] for s in sums.values())
    mean = sum(smooth[p] * s[1] for p, s in sums.items()) / total if total else 0.0
    return smooth, mean, {p for p, s in sums.items() if s[3] >= s[1]}


def content(page: Page) -> list[Block]:
    """The blocks whose tag path carries the page's text, and all others of the same region but those of link-only paths."""
    elements, rest = page.elements, [b for b in page.blocks if not page.elements[b.element].aside]
    smooth, mean, links = path_weights(page, rest)

    def carries(b: Block) -> bool:
        e = elements[b.element]
        return smooth[e.path] >= (mean if e.doubtful else LEAST_OF_MEAN * mean)

    held = [0] * len(elements)
    for b in rest:
        held[b.element] += len(b.text) * carries(b)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    articles = [i for i, e in enumerate(elements) if e.tag in ("article", "main") and held[i] > ARTICLE_SHARE * held[0]]
    region = articles[0] if articles else max(i for i, n in enumerate(held) if n >= REGION_SHARE * held[0])
    inside = [False] * len(elements)
    for i, e in enumerate(elements):
        inside[i] = i == region or i > 0 and inside[e.parent]

    def kept(b: Block) -> bool:
        e = elements[b.element]
        return inside[b.element] and not e.doubtful and e.path not in links or carries(b) and (inside[b.element] or not articles)

    return [b for b in rest if kept(b)]


def main_text(page: str | None) -> str:
    """The article's blocks joined by line breaks; empty for a null page or one without text."""
    return "\n".join(b.text for b in content(read(page))) if page else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length in characters.

    Null and empty pages and pages without an article's text have an empty one; repeated rows are repeated. Columns other
    than ``page_id``, ``url`` and ``html`` are left out.
    """
    prepare_workers(pages)

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in batches:
            yield pa.array([main_text(p.as_py()) for p in found], pa.string())

    found = with_python(pages.select("page_id", "url", "html"), "text", of, "string", "html")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
