"""Extract the main text of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decaying
weights. A container's score is discounted by its link density. The best container is selected, along with
siblings that continue the article, judged by score or matching markup. Elements identified as boilerplate
by tag, role, class or id are excluded.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from meterproof.llm.batches import make_block_udf

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
# Elements that group paragraphs within an article. Scores propagate through them without decay.
_GROUPING_TAGS = set(
    "ul ol dl blockquote figure table thead tbody tfoot tr details hgroup".split()
)
_TABLE_PART_TAGS = {"thead", "tbody", "tfoot", "tr", "td", "th"}
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _GROUPING_TAGS
    | _BOILERPLATE_TAGS
    | set("body main article section div center td th hr".split())
)
_NON_TEXT_TAGS = set(
    "title script style noscript template svg canvas iframe object video audio button select textarea".split()
)
# The open elements that each start tag implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)
# Class and id tokens that indicate boilerplate or, in _ARTICLE_NAMES, article content.
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion disqus foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate names that also match as substrings, as in "commentlist".
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ar)|footer|navbar|newsletter|sidebar", re.IGNORECASE
)
_ARTICLE_NAMES = set("article body content entry main post story text".split())
# Modifier classes such as "has-sidebar" and "ad-free" describe an element's state, not its role.
_MODIFIER = re.compile(
    r"(?<![A-Za-z])(?:(?:has|with|without|no|tag|category)[-_]\S+|[A-Za-z]+[-_](?:free|open|closed|enabled)\b)"
)
_NAME_PART = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。！？")

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_LOOSE_PARAGRAPH_CHARS = 80
_ARTICLE_CHARS = 250
_ARTICLE_BONUS, _NAME_BONUS = 25, 5
_SIBLING_SCORE_RATIO = 0.2
_LINK_DISCOUNT = 0.9


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = field(default=None, repr=False)
    is_furniture: bool = False
    bonus: int = 0
    has_title: bool = False
    has_article: bool = False
    ends_sentence: bool = False
    classes: str = ""
    chars: int = 0
    link_chars: int = 0
    # Maximum text length held directly by any single container in this subtree.
    core_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)

    @property
    def is_container(self) -> bool:
        return self.tag not in _PARAGRAPH_TAGS and self.tag not in _GROUPING_TAGS

    def is_marked_like(self, other: _Element) -> bool:
        return (self.tag, self.classes) == (other.tag, other.classes) and (
            self.tag == "section" or bool(self.classes)
        )


@dataclass(slots=True)
class _Paragraph:
    owner: _Element
    text: str
    link_chars: int


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(
        tag, parent, tag in _BOILERPLATE_TAGS, has_title=tag in ("h1", "main")
    )
    if tag in ("article", "main") or attributes.get("role") == "main":
        element.bonus = _ARTICLE_BONUS
    if attributes and tag not in ("html", "body"):
        element.classes = attributes.get("class") or ""
        class_and_id = _MODIFIER.sub(
            "", f"{element.classes} {attributes.get('id') or ''}"
        )
        tokens = {token.lower() for token in _NAME_PART.findall(class_and_id)}
        element.bonus = element.bonus or _NAME_BONUS * bool(tokens & _ARTICLE_NAMES)
        element.is_furniture |= bool(
            tokens & _BOILERPLATE_NAMES
            or _BOILERPLATE_STEM.search(class_and_id)
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
    return element


class _Page(HTMLParser):
    """Parse HTML into block elements (parents first) and ordered paragraphs, tolerating missing or stray end tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("body")]
        self.paragraphs: list[_Paragraph] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._muted = 0
        # HTMLParser can fail on "<![", which browsers treat as a comment, and on very long numeric references.
        self.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-[")))
        self.close()
        self._end_paragraph()

    def _end_paragraph(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.paragraphs.append(
                _Paragraph(
                    self._open_blocks[-1], text, min(self._link_chars, len(text))
                )
            )
        self._parts, self._link_chars = [], 0

    @staticmethod
    def _mutes(element: _Element) -> bool:
        return element.tag in _NON_TEXT_TAGS or (
            element.is_furniture and element.tag not in _BLOCK_TAGS
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        # Inside code, classes such as "comment" are syntax highlighting, not boilerplate.
        in_code = self._depths["pre"] or self._depths["code"]
        element = _build_element(
            tag, {} if in_code else dict(attrs), self._open_blocks[-1]
        )
        self._open.append(element)
        self._depths[tag] += 1
        self._muted += self._mutes(element)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            self._muted -= self._mutes(element)
            if element.tag in _BLOCK_TAGS:
                self._end_paragraph()
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0


def _compute_text_stats(elements: list[_Element], paragraphs: list[_Paragraph]) -> None:
    for element in elements:
        element.chars = element.link_chars = 0
    for paragraph in paragraphs:
        paragraph.owner.chars += len(paragraph.text)
        paragraph.owner.link_chars += paragraph.link_chars
        paragraph.owner.ends_sentence = paragraph.text.endswith(_SENTENCE_ENDS)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title
        element.parent.has_article |= (
            element.has_article or element.bonus == _ARTICLE_BONUS
        )


def _with_descendants(elements: list[_Element], roots: set[_Element]) -> set[_Element]:
    found = set(roots)
    for element in elements:
        if element.parent in found:
            found.add(element)
    return found


def _remove_boilerplate(page: _Page) -> list[_Paragraph]:
    """Drop what lies in furniture, unless that only wraps the article, as a page-wide form does."""
    _compute_text_stats(page.elements, page.paragraphs)
    flagged = {element for element in page.elements if element.is_furniture}

    def may_wrap_article(element: _Element) -> bool:
        has_content_marker = element.has_title or (
            element.tag == "form" and element.has_article
        )
        return has_content_marker and element.tag not in (
            "header",
            "nav",
            "aside",
            "footer",
        )

    def find_majority_text_candidates() -> set[_Element]:
        root = page.elements[0]
        return {
            node
            for node in candidates
            if 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
        }

    def is_headline(element: _Element) -> bool:
        return (
            element.tag in _HEADING_TAGS
            and element.parent.tag == "header"
            and element.parent.parent in articles
        )

    candidates = set(filter(may_wrap_article, flagged))
    wrappers = find_majority_text_candidates()
    if candidates - wrappers:
        # Comments can be longer than the article, so recheck the other candidates with known boilerplate excluded.
        known_boilerplate = _with_descendants(page.elements, flagged - candidates)
        _compute_text_stats(
            page.elements,
            [para for para in page.paragraphs if para.owner not in known_boilerplate],
        )
        wrappers |= {
            element
            for element in find_majority_text_candidates()
            if element.chars >= _ARTICLE_CHARS
        }
    boilerplate = _with_descendants(page.elements, flagged - wrappers)
    articles = {
        element for element in page.elements if element.tag == "article"
    } - boilerplate
    return [
        para
        for para in page.paragraphs
        if para.owner not in boilerplate or is_headline(para.owner)
    ]


def _propagate_scores(elements: list[_Element], paragraphs: list[_Paragraph]) -> None:
    nearest_container: dict[_Element | None, _Element | None] = {None: None}
    for element in elements:
        nearest_container[element] = (
            element if element.is_container else nearest_container[element.parent]
        )
    for paragraph in paragraphs:
        length = len(paragraph.text)
        n_commas = sum(map(paragraph.text.count, _COMMAS))
        base_points = (
            min(length / _FULL_PARAGRAPH_CHARS, 1) + min(length / 100, 3) + n_commas
        )
        points = base_points * (1 - _LINK_DISCOUNT * paragraph.link_chars / length)
        ancestor = nearest_container[paragraph.owner]
        ancestor.core_chars += length
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.points += weight * points
                ancestor = nearest_container[ancestor.parent]
    for element in reversed(elements[1:]):
        element.parent.core_chars = max(element.parent.core_chars, element.core_chars)


def _find_best_container(elements: list[_Element]) -> _Element:
    """Return the top-scoring container, expanded to any enclosing article and to wrappers with no other text."""
    candidates = (element for element in elements if element.points)
    best = ancestor = max(
        candidates,
        key=lambda node: (node.points + node.bonus) * (1 - node.link_density),
    )
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    while best.parent and best.parent.chars == best.chars:
        best.parent.points, best.parent.bonus = best.points, max(
            best.bonus, best.parent.bonus
        )
        best = best.parent
    return best


def _is_continuation(sibling: _Element, best: _Element, min_score: float) -> bool:
    if best.bonus == _ARTICLE_BONUS and not sibling.bonus:
        return False
    if not sibling.is_container:
        is_substantial = (
            sibling.tag in _HEADING_TAGS or sibling.chars > _LOOSE_PARAGRAPH_CHARS
        )
        # A short sentence directly under <body> is more likely a notice than article content.
        is_sentence = (
            sibling.ends_sentence
            and sibling.parent.tag != "body"
            and not best.has_title
        )
        return (is_substantial or is_sentence) and sibling.link_density < 0.25
    if best.has_title:
        # A titled container is usually the whole article. Extend it only with body text, not notices or comments.
        is_body_text = sibling.core_chars > max(
            sibling.chars / 2, _LOOSE_PARAGRAPH_CHARS
        )
        is_content = (
            is_body_text and sibling.score >= min_score
        ) or sibling.tag == best.tag == "section"
    else:
        is_content = sibling.is_marked_like(best) or sibling.score >= min_score
    return sibling.link_density < 0.5 and (
        is_content or best.bonus == sibling.bonus == _NAME_BONUS
    )


def _select_content_siblings(
    siblings: list[_Element], best: _Element, min_score: float
) -> list[_Element]:
    """Return ``best``, its continuation siblings and the short blocks between them, excluding trailing headings."""
    indices = [
        i
        for i, sibling in enumerate(siblings)
        if sibling is best or _is_continuation(sibling, best, min_score)
    ]
    while (
        siblings[indices[-1]].tag in _HEADING_TAGS and siblings[indices[-1]] is not best
    ):
        indices.pop()
    selected = {siblings[i] for i in indices}
    span = siblings[indices[0] : indices[-1] + 1]
    return [
        node
        for node in span
        if node in selected or (not node.is_container and node.link_density < 0.5)
    ]


def _find_article_parts(elements: list[_Element]) -> set[_Element]:
    """Return the best container and its continuation siblings.

    If they cover all of their parent's text, expand to the parent's siblings with matching markup.
    """
    children: dict[_Element | None, list[_Element]] = defaultdict(list)
    for element in elements:
        if element.chars:
            children[element.parent].append(element)
    best = _find_best_container(elements)
    parts = _select_content_siblings(
        children[best.parent], best, _SIBLING_SCORE_RATIO * best.score
    )
    while (
        best.parent
        and not best.has_title
        and sum(part.chars for part in parts) == best.parent.chars
    ):
        best.parent.bonus = max(best.bonus, best.parent.bonus)
        best = best.parent
        if best.has_title or best.bonus == _ARTICLE_BONUS:
            break
        parts = _select_content_siblings(children[best.parent], best, math.inf)
    return set(parts)


def main_text(html: str | None) -> str:
    """Return a page's article text in document order, with whitespace collapsed to single spaces."""
    page = _Page(html or "")
    elements = page.elements
    paragraphs = _remove_boilerplate(page)
    if not paragraphs:
        return ""
    _compute_text_stats(elements, paragraphs)
    _propagate_scores(elements, paragraphs)
    roots = _find_article_parts(elements)
    content, n_chars = _with_descendants(elements, roots), sum(
        root.chars for root in roots
    )
    link_lists = {
        element
        for element in content - roots
        if element.link_density > 0.5
        and 2 * element.chars < n_chars
        and element.tag not in _PARAGRAPH_TAGS | _TABLE_PART_TAGS
    }
    content -= _with_descendants(elements, link_lists)
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.owner in content
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the ``main_text`` of each full ``html`` document.

    The text is empty for null, empty and boilerplate-only pages. Score ties resolve to the first container.
    There is no limit on page size or nesting depth. Produces one row per input row, without a shuffle.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", make_block_udf(pages.sparkSession, extract, "string")("html")
    )
