"""Detect boilerplate such as menus, footers, ads and comments from a page's markup."""

import re
from collections import Counter
from collections.abc import Collection
from functools import cached_property

from riskloom.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and class/id keywords that commonly indicate boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs consent cookie cookies footer gdpr menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = frozenset("banner header masthead".split())
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main text".split())
CONTENT_TAGS = frozenset({"article", "main"})

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-comments", "tag-cookies" or "menu-open" describe state or metadata, not the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:category|has|no|tag|with)[-_].*|.*[-_](?:closed|disabled|enabled|open)",
    re.IGNORECASE,
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies)|responses?)|comments \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def find_boilerplate(page: Page) -> set[Element]:
    """Return all boilerplate elements and their descendants."""
    landmarks = _PageLandmarks(page)
    boilerplate = set()
    for element in page.elements:
        if element.parent in boilerplate or landmarks.is_furniture(element):
            boilerplate.add(element)
    return boilerplate


def is_content(element: Element) -> bool:
    """Return whether an element's tag, role, class, id or itemprop marks it as content."""
    if element.tag in CONTENT_TAGS or element.attributes.get("role") in CONTENT_TAGS:
        return True
    return bool(_extract_name_words(element) & CONTENT_WORDS)


class _PageLandmarks:
    """Index of page landmarks (``main``, ``article``, ``h1``), used to confirm or override keyword matches."""

    def __init__(self, page: Page):
        self._page = page

    def is_furniture(self, element: Element) -> bool:
        """Return whether an element is boilerplate, assuming none of its ancestors are.

        Unless hidden, ancestors of ``main`` are always kept. So are elements inside code blocks, where class names
        are used for syntax highlighting.
        """
        if _is_hidden(element):
            return True
        return (
            self._is_suspect(element)
            and element not in self._around_main
            and not self._listing_of[element.parent]
        )

    def _is_suspect(self, element: Element) -> bool:
        words = _extract_name_words(element)
        if (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        ):
            return True
        if words & COMMENT_WORDS or element in self._headed_as_comments:
            return True
        if element.tag in CONTENT_TAGS:
            # Following the HTML spec's convention, treat an article nested in one with its own text as a comment.
            return (
                element.tag == "article"
                and self._article_of[element.parent] in self._written_articles
            )
        if element.tag == "form" or words & BOILERPLATE_WORDS:
            return not self._wraps_the_article(element)
        if element.tag == "header" or (
            words & HEADER_WORDS and element.tag not in HEADINGS
        ):
            has_article_context = (
                self._content_of[element.parent]
                or words & ARTICLE_WORDS
                or element in self._around_article
            )
            return not (has_article_context and element in self._around_title)
        return False

    def _wraps_the_article(self, element: Element) -> bool:
        """Return whether an element wraps the main article.

        A form containing an ``article`` always qualifies. Otherwise, two of three signals are required: the element
        contains the title, is marked as content, or holds most of the page's non-link text.
        """
        if element.tag == "form" and element in self._around_article:
            return True
        article_elsewhere = (
            self._around_article or self._around_main
        ) and element not in self._around_article
        has_most_text = (
            not article_elsewhere
            and 2 * self._plain_chars[element] > self._plain_chars[None]
        )
        return (
            sum([element in self._around_title, is_content(element), has_most_text])
            >= 2
        )

    @cached_property
    def _around_main(self) -> set[Element | None]:
        return _find_tag_ancestors(self._page, "main")

    @cached_property
    def _around_article(self) -> set[Element | None]:
        return _find_tag_ancestors(self._page, "article")

    @cached_property
    def _around_title(self) -> set[Element | None]:
        return _find_tag_ancestors(self._page, "h1")

    @cached_property
    def _article_of(self) -> dict[Element | None, Element | None]:
        return _innermost(self._page, {"article"})

    @cached_property
    def _content_of(self) -> dict[Element | None, Element | None]:
        return _innermost(self._page, CONTENT_TAGS)

    @cached_property
    def _listing_of(self) -> dict[Element | None, Element | None]:
        return _innermost(self._page, {"code", "pre"})

    @cached_property
    def _written_articles(self) -> set[Element | None]:
        owners = (
            block.owner
            for block in self._page.blocks
            if block.owner.tag not in HEADINGS
        )
        return {self._article_of[owner] for owner in owners} - {None}

    @cached_property
    def _plain_chars(self) -> Counter[Element | None]:
        """Non-link character count of each element's subtree. The ``None`` key holds the page total."""
        char_counts: Counter[Element | None] = Counter()
        for block in self._page.blocks:
            char_counts[block.owner] += sum(
                len(text.strip())
                for element, text in block.pieces
                if not element.in_link
            )
        for element in reversed(self._page.elements):
            char_counts[element.parent] += char_counts[element]
        return char_counts

    @cached_property
    def _headed_as_comments(self) -> set[Element | None]:
        """Elements that start with a heading such as "12 Comments", unless it is the page's first block."""
        comment_sections, visited = set(), set()
        for block in self._page.blocks:
            element = block.owner
            if visited and element.tag in HEADINGS and element.parent not in visited:
                if _COMMENT_HEADING_PATTERN.fullmatch(
                    "".join(text for _, text in block.pieces).strip()
                ):
                    comment_sections.add(element.parent)
            while element and element not in visited:
                visited.add(element)
                element = element.parent
        return comment_sections


def _find_tag_ancestors(page: Page, tag: str) -> set[Element | None]:
    """Return the ancestors of all elements with the given tag."""
    ancestors = set()
    for element in reversed(page.elements):
        if element in ancestors or element.tag == tag:
            ancestors.add(element.parent)
    return ancestors


def _innermost(
    page: Page, tags: Collection[str]
) -> dict[Element | None, Element | None]:
    """Map each element to its closest ancestor-or-self with a tag in ``tags``, or ``None`` if there is no match."""
    closest: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        closest[element] = element if element.tag in tags else closest[element.parent]
    return closest


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )


def _extract_name_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class, id and itemprop, skipping modifier classes.

    Heading ids are ignored because they are generated from the heading text.
    """
    if not element.attributes:
        return set()
    name_attributes = (
        ("class", "itemprop")
        if element.tag in HEADINGS
        else ("class", "id", "itemprop")
    )
    names = " ".join(
        element.attributes.get(attribute) or "" for attribute in name_attributes
    ).split()
    return {
        word.lower()
        for name in names
        if not _MODIFIER_CLASS_PATTERN.fullmatch(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
