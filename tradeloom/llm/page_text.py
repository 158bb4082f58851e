"""Main text of web pages by tree scoring.

The page becomes a tree.  Every paragraph gives points for its length and its commas to the elements above it,
fewer the farther they are; an element's points are discounted by the share of its text that is links.  The element
with most points is the main container, and siblings that score well beside it are kept too.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

#: Comments, declarations and tags.  An unquoted ``<`` ends the search for a tag's end, so no text is read again and again.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

#: Elements whose content is no text of the page.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "select", "object"})
#: Elements around the content of a page, never part of it.
OUTSIDE = frozenset({"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"})
_RAW_END = {tag: re.compile(f"</{tag}(?![a-z0-9-])", re.I) for tag in RAW}
CONTENT = ("article", "main")
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
#: Elements that start a new block of text.
BLOCKS = frozenset({
    "address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"})
#: An element of the first kind ends an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words for menus, adverts, notices, comments and the like.  A class, id or role made of them marks an element.
UNLIKELY = frozenset({
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "skip", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"})
#: Words that may stand beside those in such a name, as in ``comment-list``; any other word gives it another meaning.
BESIDE = frozenset({
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "left", "links", "list", "main", "outer", "panel", "posts",
    "primary", "right", "secondary", "section", "signup", "site", "slot", "thread", "top", "unit", "wrap", "wrapper"})
#: Words that mark an element whatever stands beside them, as in ``user-comments`` or ``google-ads``.
ALWAYS = frozenset({"ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus"})
#: A marked element with so many times the text outside marked elements holds the page's content.
HOLDS_CONTENT = 5
START = {"article": 25, "main": 25, "div": 5, "section": 5, "blockquote": 3, "td": 3, "pre": 3, "ul": -3, "ol": -3, "dl": -3, "table": 0}
SIBLING_SHARE = 0.2


class Element:
    """A node of the page's tree; ``parts`` holds text and elements in page order.

    A ``marked`` element is dropped for its names alone."""

    __slots__ = ("tag", "parent", "parts", "dropped", "marked", "points", "chars", "linked", "commas")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, marked: bool = False):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped or marked, marked and not dropped
        self.parts: list[str | Element] = []
        self.points = float(START.get(tag, 0))
        self.chars = self.linked = self.commas = 0


def _judge(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is never part of the main text, and whether its names mark it."""
    if tag in OUTSIDE or tag == "header" and not inside:
        return True, False
    marked = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" and value != "until-found" or name == "aria-hidden" and value == "true":
            return True, False
        if name in ("class", "id", "role") and tag not in ("html", "body", "article", "main"):
            marked = marked or any(map(_is_mark, value.split()))
    return False, marked


def _is_mark(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & ALWAYS) or bool(words & UNLIKELY) and words <= UNLIKELY | BESIDE


def _spare_content(root: Element) -> None:
    """Take back the marked elements that hold the page's content, so that the score decides on them.

    These hold a main element, or the only article and most of the text, or nearly all text.  Links do not count as text.
    Marked elements inside them are judged next, against what has been taken back by then."""
    holders, up = [root], [0]
    text, mains, articles = [0], [0], [0]  # of each holder, without the marked elements inside it
    stack = [(root, 0, False)]
    while stack:
        e, at, linked = stack.pop()
        if e.marked:
            holders.append(e)
            up.append(at)
            at = len(up) - 1
            for x in (text, mains, articles):
                x.append(0)
        mains[at] += e.tag == "main"
        articles[at] += e.tag == "article"
        linked = linked or e.tag == "a"
        for x in e.parts:
            if isinstance(x, Element):
                if x.marked or not x.dropped:
                    stack.append((x, at, linked))
            elif not linked:
                text[at] += len(x.strip())
    inside: list[list[int]] = [[] for _ in up]
    all_text, all_mains, all_articles = text[:], mains[:], articles[:]
    for i in range(len(up) - 1, 0, -1):
        inside[up[i]].append(i)
        for x in (all_text, all_mains, all_articles):
            x[up[i]] += x[i]
    kept, content, waiting = text[0], mains[0] + articles[0], inside[0]
    while waiting:
        times = lambda i: 0 if all_mains[i] else 1 if all_articles[i] == 1 and not content else HOLDS_CONTENT
        spared = [i for i in waiting if all_text[i] > kept * times(i)]
        for i in spared:
            holders[i].dropped = False
        kept += sum(text[i] for i in spared)
        content += sum(mains[i] + articles[i] for i in spared)
        waiting = [j for i in spared for j in inside[i]]


#: Elements that a paragraph within them, or another one of the second kind, does not end.
_AROUND_PARAGRAPHS = ("article", "main", "section", "div", "td", "th", "li", "table", "blockquote")
_AROUND_ITEMS = ("ul", "ol", "dl", "table", "select")


class _Path:
    """The open elements, outermost first, and the places of each kind among them."""

    def __init__(self, root: Element):
        self.elements, self.places = [root], defaultdict(list)

    def open(self, e: Element) -> None:
        self.places[e.tag].append(len(self.elements))
        self.elements[-1].parts.append(e)
        self.elements.append(e)

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of these kinds; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, tags: Iterable[str], fence: Iterable[str] = ()) -> None:
        """End the innermost open element of ``tags`` and all within it, unless one of ``fence`` lies in between."""
        place = self.last(tags)
        if place > self.last(fence):
            for e in self.elements[place:]:
                self.places[e.tag].pop()
            del self.elements[place:]


def parse(page: str) -> Element:
    """The tree of a page.  Wrong nesting is mended: unknown end tags are ignored, open elements end with their parent.

    Every element is opened and closed once, so time grows with the page's length, however it is nested."""
    root = Element("html", None)
    path, at, marks = _Path(root), 0, False
    end = page.rfind(">") + 1  # nothing after it is a tag
    while found := _TOKEN.search(page, at, end):
        if found.start() > at:
            path.elements[-1].parts.append(page[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(page)
        elif found[1]:
            path.close([tag])
        elif tag in RAW:
            close = _RAW_END[tag].search(page, at)
            at = page.find(">", close.end()) + 1 if close else 0
            if not at:
                return _finished(root, marks)
        elif tag in VOID:
            if tag in BLOCKS:
                path.elements[-1].parts.append(Element(tag, path.elements[-1]))
        elif tag not in ("html", "body"):
            if tag in BLOCKS:
                path.close(["p"], _AROUND_PARAGRAPHS)
            path.close(CLOSES.get(tag, ()), _AROUND_ITEMS)
            child = Element(tag, path.elements[-1], *_judge(tag, found[3], tag in CONTENT or path.last(CONTENT) > 0))
            marks = marks or child.marked
            path.open(child)
    tail = page[at:]
    path.elements[-1].parts.append(tail[:tail.find("<!--")] if "<!--" in tail else tail)
    return _finished(root, marks)


def _finished(root: Element, marks: bool) -> Element:
    if marks:
        _spare_content(root)
    return root


def _kept(root: Element) -> list[Element]:
    """All elements that are not dropped, parents first."""
    out, stack = [], [root]
    while stack:
        out.append(e := stack.pop())
        stack.extend(x for x in reversed(e.parts) if isinstance(x, Element) and not x.dropped)
    return out


def score(root: Element) -> Element:
    """Spread the paragraphs' points and return the main container."""
    every = _kept(root)
    for e in reversed(every):  # children come first
        own = "".join(x for x in e.parts if isinstance(x, str))
        e.chars += len(own.strip())
        e.commas += own.count(",")
        if e.tag == "a":
            e.linked = e.chars
        inline = e.tag not in BLOCKS
        if not inline and e.chars > 0 and own.strip() or e.tag in ("p", "pre", "td", "li", "blockquote") and e.chars:
            points, up, level = 1 + e.commas + min(e.chars / 100, 3), e.parent or e, 1
            while up and level < 6:
                up.points += points / (1 if level == 1 else 2 if level == 2 else 3 * level)
                up, level = up.parent, level + 1
        if e.parent:
            e.parent.chars += e.chars
            e.parent.linked += e.linked
            if inline:
                e.parent.commas += e.commas
    for e in every:
        e.points *= 1 - min(e.linked / max(e.chars, 1), 1)
    holders = [e for e in every if e.tag not in ("p", "a", "html") and e.tag in BLOCKS and e.chars] or [root]
    best = max(holders, key=lambda e: e.points)
    up = best
    while up.parent:  # an article is kept whole, with its heading
        if up.tag in ("article", "main"):
            return up
        up = up.parent
    return best


def main_text(page: str | None) -> str:
    """The main text of a page: blocks in page order, white space as single spaces, character references decoded."""
    if not page:
        return ""
    root = parse(page)
    best = score(root)
    chosen = [best]
    if best.parent:
        least = max(10.0, SIBLING_SHARE * best.points)
        chosen = [e for e in best.parent.parts if isinstance(e, Element) and not e.dropped and (
            e is best or e.points >= least and e.tag in BLOCKS
            or e.tag in ("p", "section", "h1", "h2", "h3") and e.chars and e.linked < 0.25 * e.chars)]
    out: list[str] = []
    stack: list[str | Element] = list(reversed(chosen))
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            out.append(x)
        elif not x.dropped:
            space = " " if x.tag in BLOCKS else ""
            stack.extend([space, *reversed(x.parts), space])
    return " ".join(entities.unescape("".join(out)).split())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page; a null or empty page has an empty text.

    Each page is judged by itself, so repeated rows give equal results; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches, "html"):
            texts = [main_text(x) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()),
                                              "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
