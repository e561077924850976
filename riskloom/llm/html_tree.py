"""Parse HTML, including malformed markup, into text blocks and an element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody td tfoot thead tr ul".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS | {"hr"}
UNRENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_SKELETON_TAGS = frozenset({"html", "head", "body"})

# These references are far outside the Unicode range and can exceed Python's int conversion limit. They decode to U+FFFD.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. Elements only reference ancestors, so trees of any depth are traversed without recursion."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    block: Element | None = None
    in_link: bool = False
    rendered: bool = True


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, stored as its innermost block element and (element, text) fragments."""

    owner: Element
    pieces: list[tuple[Element, str]]


@dataclass(slots=True)
class Page:
    """A parsed page: elements in pre-order (root first, parents before children) and blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page, decoding character references. Missing end tags are inferred and unmatched ones are ignored.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html))
    # close() would emit unterminated markup as text and rescan the remaining input from every "<".
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("body", {}, None)
        self.page = Page([root], [])
        self._open = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[Element, str]] = []
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS and self._open[-1].rendered:
            self.end_block()
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS or tag in _SKELETON_TAGS:
            return
        parent = self._open[-1]
        element = Element(tag, dict(attrs), parent)
        element.block = None if tag in BLOCK_TAGS else parent.block or parent
        element.in_link = parent.in_link or (
            tag == "a" and "href" in element.attributes
        )
        element.rendered = parent.rendered and tag not in UNRENDERED_TAGS
        self.page.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._open[-1].rendered:
            self.end_block()
        if tag in HEADINGS:
            self._close_implied(HEADINGS, CONTAINER_TAGS)
        else:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].rendered:
            return
        if not data.isspace():
            self._after_line_break = False
        elif not self._pieces:
            return
        self._pieces.append((self._open[-1], data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            innermost = self._pieces[0][0]
            self.page.blocks.append(Block(innermost.block or innermost, self._pieces))
            self._pieces = []

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_line_break:
            self.end_block()
        self.handle_data(" ")
        self._after_line_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open element with the given tag, along with its open descendants."""
        if depths := self._depths.get(tag):
            self._close_from(depths[-1])

    def _close_implied(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.block is None and closed.rendered:
                self.end_block()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with a tag in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )
