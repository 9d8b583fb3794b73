"""The main text of web pages, found by scoring the page's element tree.

Blocks of text give points for their length and commas to the elements around
them; an element's points are discounted by the share of its text that is in links.
The best element, or the article that it is part of, holds the main text, and
what stands beside it belongs to it, unless it is mostly links.

Names of classes only raise a doubt: what they mark is left out unless its text
speaks for it, by being most of the page's or running text within an article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.session import ship_package

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_DROPPED = frozenset("script style noscript template head title nav footer aside button select textarea iframe svg canvas dialog".split())
_BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6
    header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Words of class and id names that mark what isn't the article: by their text, and by their links or place.
_NEVER = frozenset("""ad ads advert advertisement adverts alert banner comment comments consent cookie cookies disqus modal newsletter notice popup
    promo replies reply respond sponsor sponsored subscribe""".split())
_RARELY = frozenset("""breadcrumb breadcrumbs footer header masthead menu nav navbar navigation pager pagination related share sharing sidebar social
    toolbar widget""".split())
_MAYBE = frozenset("article body content main".split())
#: Names that say how a page is set up and not what an element holds, such as has-comments or comments-open.
_STATE = re.compile(r"(has|no|with|without)[-_].*|.*[-_](open|closed|enabled|disabled|on|off)", re.IGNORECASE)
#: Shares of the page's running text from which an element stays, whatever its names.
_MOST_NEVER, _MOST_RARELY = 0.9, 0.5
_TEXT_TAGS = frozenset("p li td th dt dd blockquote pre h1 h2 h3 h4 h5 h6".split())
#: Open elements that the start of another ends, as their own end tags may be left out; none of ``_LISTS`` may stand between.
_ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "caption"),
             "thead": ("caption",), "tbody": ("thead", "tbody", "caption"), "tfoot": ("thead", "tbody", "caption")}
_LISTS = frozenset("ul ol table dl".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_ENDS_PARAGRAPH = _BLOCKS | {"aside", "dialog", "footer", "nav"}
#: Share of the best element's points from which the one around it is taken instead.
_AROUND = 0.7
#: Characters of running text from which a form is part of the page and not a means to send something.
_FORM_TEXT = 500


class _Element:
    __slots__ = ("children", "has_article", "in_article", "links", "parent", "points", "running", "size", "tag")

    def __init__(self, tag: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        self.has_article = tag in ("article", "main")
        self.children: list[_Element | str] = []
        self.points, self.size, self.links, self.running = 0.0, 0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.links / self.size) if self.size else 0.0

    def leave_out(self) -> None:
        self.tag, self.children = "hr", []


class _Tree(HTMLParser):
    """Builds the elements that may hold main text.

    The others are built too, so that they end where HTML ends them, but are not
    among the children of their parent: a line break stands there instead.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        self.doubtful: list[tuple[_Element, float]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in _IN_HEAD:
            self.at = self.at.parent
        if tag in ("html", "body"):
            return
        if tag in _ENDS_PARAGRAPH:
            self._close(("p",), _BLOCKS)
        if tag in _ENDED_BY:
            self._close(_ENDED_BY[tag], _LISTS)
        element = _Element(tag, self.at)
        if tag in _VOID:
            self.at.children.append(element)
            return
        self.at.children.append(_Element("hr", self.at) if tag in _DROPPED or self._beside(tag) else element)
        self.at = element
        self.elements.append(element)
        self.open[tag] += 1
        if most := _doubt(attrs):
            self.doubtful.append((element, most))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID:
            self._close((tag,), frozenset(("template", "svg")) if tag in _BLOCKS or tag in _DROPPED else _BLOCKS - {"p"})

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.at = self.at.parent
        self.at.children.append(data)

    def close(self) -> None:
        """Finish the tree and empty the elements that don't hold main text by their names, and forms with little running text."""
        super().close()
        self.measure()
        page, doubtful = self.root.running, dict(self.doubtful)

        def at_article(element: _Element) -> bool:
            return element.has_article or element.in_article or not self.root.has_article

        for element in self.elements:
            most = doubtful.get(element)
            if element.tag == "form" and element.running < max(min(_FORM_TEXT, page / 2), 1):
                element.leave_out()
            elif most and not (page and element.running >= most * page and at_article(element)):
                text = (element.in_article or element.tag in _TEXT_TAGS) and 2 * element.running > element.size
                if most == _MOST_NEVER or not text:
                    element.leave_out()

    def measure(self) -> None:
        """Give every element its points, and its text's length, in all, in links and in running text."""
        for element in self.elements:
            element.points, element.size, element.links, element.running = 0.0, 0, 0, 0
        for holder, text, linked in _blocks(self.root):
            element = holder.parent if holder.tag in ("p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6") and holder.parent else holder
            element.points += (len(text) >= 25) + text.count(",") + min(len(text) / 100, 3)
            holder.size += len(text)
            holder.links += linked
            # Running text is longer than labels and not mostly links.
            holder.running += len(text) if len(text) >= 25 and 2 * linked < len(text) else 0
        for element in reversed(self.elements[1:]):  # those inside come after those around them
            around = element.parent
            around.points += element.points / 2
            around.size += element.size
            around.links += element.links
            around.running += element.running
            around.has_article |= element.has_article

    def _close(self, tags: tuple[str, ...], borders: frozenset[str]) -> None:
        """Leave the nearest open element of these names, unless one of ``borders`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        while element.parent and element.tag not in tags:
            if element.tag in borders:
                return
            element = element.parent
        if element.parent:
            while self.at is not element.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def _beside(self, tag: str) -> bool:
        """Whether this is the header of the page and not of an article."""
        return tag == "header" and not (self.open["article"] or self.open["main"])


def _doubt(attrs: list[tuple[str, str | None]]) -> float:
    """The share of the page's running text that an element of these names must hold to stay; 0 if they raise no doubt."""
    named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
    if "hidden" in named:
        return math.inf
    names = " ".join(name for name in " ".join(named.values()).split() if not _STATE.fullmatch(name))
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    if words & _NEVER:
        return _MOST_NEVER
    return _MOST_RARELY if words & _RARELY and not words & _MAYBE else 0


def _blocks(element: _Element) -> Iterator[tuple[_Element, str, int]]:
    """The text blocks under an element in page order: the element that holds it, the text, and its length in links."""
    text: list[str] = []
    linked = 0
    holder = element
    todo: list[tuple[_Element | str | None, _Element, bool]] = [(element, element, False)]
    while todo:
        node, parent, link = todo.pop()
        if isinstance(node, str):
            text.append(node)
            linked += len(node) if link else 0
            continue
        if node is None or node.tag in _BLOCKS:
            if joined := " ".join("".join(text).split()):
                yield holder, joined, min(linked, len(joined))
            text, linked = [], 0
            holder = parent if node is None else node
        elif node.tag == "br":
            text.append(" ")
        if node is not None:
            if node.tag in _BLOCKS:
                todo.append((None, parent, link))
            todo.extend((child, node if node.tag in _BLOCKS else parent, link or node.tag == "a") for child in reversed(node.children))
    if joined := " ".join("".join(text).split()):
        yield holder, joined, min(linked, len(joined))


def main_text(html: str | None) -> str:
    """The page's main text, its blocks joined by line breaks; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.measure()
    best = max(tree.elements, key=_Element.score)
    outer, element = {}, best
    while element:
        outer.setdefault(element.tag, element)
        element = element.parent
    whole = outer.get("article") or outer.get("main")
    # Text that is divided over a few inner elements gives each of them about the points of the one around them.
    while not whole and best.parent and best.parent.score() >= _AROUND * best.score():
        best = best.parent
    best = whole or best
    if not best.parent or best.tag in ("article", "main"):
        return "\n".join(text for _, text, _ in _blocks(best))
    around = best.parent
    around.children = [e for e in around.children if e is best or isinstance(e, str) or e.tag not in _BLOCKS or not _mostly_links(e)]
    return "\n".join(text for holder, text, linked in _blocks(around) if holder is not around or 2 * linked < len(text))


def _mostly_links(element: _Element) -> bool:
    blocks = list(_blocks(element))
    return 2 * sum(linked for *_, linked in blocks) >= sum(len(text) for _, text, _ in blocks) > 0


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every page's whole ``html``.

    White space inside a block becomes one space, and blocks are joined by one
    line break. A null or empty page, and one without text, gives an empty text.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
