"""Lenient HTML parser that flattens a page into lists of elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: void (no end tag), inline, and non-content (text is never extracted).
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose direct text nodes count as paragraphs, as on pages laid out with <br> tags.
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}")
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


@dataclass(eq=False)
class Element:
    """An HTML element. Tracks its visible `children`, its nearest `block` and container (`box`),
    either of which may be the element itself, and whether it is inside a link or an article.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = None

    def __post_init__(self) -> None:
        self.children: list[Element] = []
        self.is_block = self.tag not in _INLINE and self.tag not in _VOID
        self.block = self if self.is_block else self.parent.block
        self.box = self if self.tag in CONTAINERS else self.parent.box
        self.in_article = self.is_article() or bool(
            self.parent and self.parent.in_article
        )
        self.in_link = self.is_link() or bool(self.parent and self.parent.in_link)
        self.is_unseen = self.tag in _NON_CONTENT or bool(
            self.parent and self.parent.is_unseen
        )

    def is_article(self) -> bool:
        return self.tag in ("article", "main")

    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.attributes


class Page(HTMLParser):
    """A parsed page with its visible `elements` (body first) and `texts` in document order.

    Each text node is paired with its parent element, and block boundaries are recorded as spaces
    belonging to the body. Character references are decoded, missing end tags are inferred and
    unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        super().__init__()
        self.body = self._current = Element("body", {})
        self.elements = [self.body]
        self.texts = []
        self._open = Counter()
        # HTMLParser may reject marked sections and overlong numeric character references, so
        # rewrite them to match browser behavior.
        html = _OVERLONG_REFERENCE.sub("&#xFFFD", html.replace("<![", "<!-["))
        # Append an empty comment to terminate unclosed markup and avoid rescanning it repeatedly.
        self.feed(_TRUNCATED_TAG.sub("", html) + "<!---->")
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag(tag)
        elif tag not in _INLINE and tag not in _VOID and tag not in _NON_CONTENT:
            while self._current.block.tag in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
                self.handle_endtag(self._current.block.tag)
        element = Element(tag, dict(attrs), self._current)
        if not element.is_unseen:
            self.elements.append(element)
            self._current.children.append(element)
            self._mark_edge(tag)
        if tag not in _VOID:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._current.block.tag in HEADINGS:
            tag = self._current.block.tag
        if not self._current.is_unseen:
            self._mark_edge(tag)
        target_open_count = self._open[tag] - 1
        while 0 <= target_open_count < self._open[tag]:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self.texts.append((self._current, data))

    def _mark_edge(self, tag: str) -> None:
        if tag not in _INLINE:
            self.texts.append((self.body, " "))
