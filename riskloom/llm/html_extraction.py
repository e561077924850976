"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decaying weights.
Container scores are then discounted by link density. The top-scoring container is selected as the article, along
with siblings that score high enough or contain plain prose. Boilerplate identified from the markup (menus, footers,
ads, comments) is not scored and is removed even when nested inside the article.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import to_positional_columns, restore_columns, text_or_empty
from riskloom.llm.html_furniture import CONTENT_TAGS, find_boilerplate, is_content
from riskloom.llm.html_tree import (
    CONTAINER_TAGS,
    HEADINGS,
    TEXT_TAGS,
    Element,
    Page,
    parse_page,
)

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
FULL_PARAGRAPH_CHARS = 25
CONTENT_POINTS = 25
SIBLING_SCORE_RATIO = 0.2
PROSE_CHARS = 80
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5

_GROUPING_TAGS = frozenset(
    "blockquote dl figure ol section table tbody thead tr ul".split()
)


def extract_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace a ``text`` column containing the article's text blocks, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Score ties resolve to the first container. Each row is processed independently and
    in full, so duplicate rows get the same text and an empty input produces an empty output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array([parse_main_text(page.as_py()) for page in html], pa.string())

    text = extract_text_udf(F.make_valid_utf8(text_or_empty(html_col)))
    return pages_df.select(*to_positional_columns(pages_df), text.alias("text")).select(
        *restore_columns(pages_df, "text")
    )


def parse_main_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = _ScoredPage(parse_page(html))
    article_elements = page.article_elements()
    return "\n\n".join(
        paragraph.text
        for paragraph in page.paragraphs
        if paragraph.owner in article_elements
    )


class _Paragraph(NamedTuple):
    owner: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        comma_count = sum(map(self.text.count, ",，、،"))
        length_points = min(len(self.text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
        return (1 + comma_count + length_points) * min(
            len(self.text) / FULL_PARAGRAPH_CHARS, 1
        )

    @property
    def is_prose(self) -> bool:
        """Whether the paragraph is long with low link density, or a short sentence without links."""
        if len(self.text) > PROSE_CHARS:
            return self.link_chars < PROSE_LINK_DENSITY * len(self.text)
        return self.text.endswith(".") and not self.link_chars


class _ScoredPage:
    """A page's non-boilerplate paragraphs, with aggregate metrics and scores for their ancestor elements."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self.paragraphs = list(_extract_paragraphs(page, find_boilerplate(page)))
        self._chars = self._totals(lambda paragraph: len(paragraph.text))
        self._link_chars = self._totals(lambda paragraph: paragraph.link_chars)
        self._prose = self._totals(lambda paragraph: paragraph.is_prose)
        raw_scores: dict[Element, float] = defaultdict(float)
        for paragraph in self.paragraphs:
            points = paragraph.points
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _iter_self_and_ancestors(self._container(paragraph))
            ):
                raw_scores[ancestor] += weight * points
        self._scores = {
            element: (points + CONTENT_POINTS * is_content(element))
            * (1 - self._link_density(element))
            for element, points in raw_scores.items()
        }

    def article_elements(self) -> set[Element]:
        """Return the article root, its qualifying siblings and their descendants, excluding nested link lists."""
        if not self._scores:
            return set()
        top_candidate = max(self._scores, key=self._scores.__getitem__)
        article_root = self._whole_article(top_candidate)
        selected: set[Element] = set()
        for element in filter(self._chars.get, self._elements):
            if element.parent in selected:
                in_article = not self._is_link_list(element)
            elif element.parent is article_root.parent and element is not article_root:
                in_article = self._continues(
                    element,
                    article_root,
                    SIBLING_SCORE_RATIO * self._scores[top_candidate],
                    leads=article_root not in selected,
                )
            else:
                in_article = element is article_root
            if in_article:
                selected.add(element)
        return selected

    def _totals(self, metric: Callable[[_Paragraph], int]) -> Counter[Element]:
        """Sum ``metric`` over the paragraphs in each element's subtree."""
        totals: Counter[Element] = Counter()
        for paragraph in self.paragraphs:
            totals[paragraph.owner] += metric(paragraph)
        for element in reversed(self._elements):
            if element.parent and element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _container(self, paragraph: _Paragraph) -> Element:
        """Return the first element to receive a paragraph's score. A div with no other text counts as the paragraph."""
        owner = paragraph.owner
        is_paragraph_wrapper = self._chars[owner] == len(
            paragraph.text
        ) and not is_content(owner)
        return (
            owner.parent
            if owner.parent and (owner.tag in TEXT_TAGS or is_paragraph_wrapper)
            else owner
        )

    def _whole_article(self, top_candidate: Element) -> Element:
        """Walk up to the enclosing ``article``, if any, then past grouping tags and wrappers with no extra text."""
        article_root = next(
            (
                element
                for element in _iter_self_and_ancestors(top_candidate)
                if element.tag == "article"
            ),
            top_candidate,
        )
        while article_root.parent and (
            article_root.tag in _GROUPING_TAGS
            or self._chars[article_root.parent] == self._chars[article_root]
        ):
            article_root = article_root.parent
        return article_root

    def _continues(
        self, sibling: Element, article_root: Element, min_score: float, leads: bool
    ) -> bool:
        """Return whether ``sibling`` is part of the article. ``leads`` is true if it precedes ``article_root``."""
        if self._link_density(sibling) >= PROSE_LINK_DENSITY:
            return False
        if sibling.tag in HEADINGS:
            return leads
        if article_root.tag in CONTENT_TAGS and sibling.tag != article_root.tag:
            return False
        if sibling.attributes.get("class") and sibling.attributes[
            "class"
        ] == article_root.attributes.get("class"):
            return True
        if sibling.tag == "article":
            # Teasers also use <article>, so raise the threshold to cancel out the sibling's content bonus.
            min_score += CONTENT_POINTS * (1 - self._link_density(sibling))
        return self._prose[sibling] > 0 and (
            sibling.tag in TEXT_TAGS or self._scores.get(sibling, 0) >= min_score
        )

    def _is_link_list(self, element: Element) -> bool:
        mostly_links = self._link_density(element) > MENU_LINK_DENSITY
        return (
            element.tag in CONTAINER_TAGS and mostly_links and not self._prose[element]
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / self._chars[element]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _extract_paragraphs(page: Page, boilerplate: set[Element]) -> Iterator[_Paragraph]:
    for block in page.blocks:
        fragments = [
            (element, text)
            for element, text in block.pieces
            if element not in boilerplate
        ]
        if text := _normalize_whitespace("".join(text for _, text in fragments)):
            link_text = _normalize_whitespace(
                "".join(text for element, text in fragments if element.in_link)
            )
            yield _Paragraph(block.owner, text, len(link_text))


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
