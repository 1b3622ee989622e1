"""Derive weak labels for a page's blocks from its markup. The network is trained on these labels."""

from collections import Counter
from collections.abc import Iterator
from enum import Enum

from gaugeline.llm.html.blocks import Element, Page

# Tags and class, id or role tokens that mark an element as boilerplate or as article content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "header hidden legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo rail recommended related replies reply respond responses search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Above this fraction of the page's prose, an element is a page wrapper regardless of its names. A headline lowers it.
_WRAPPER_TEXT_RATIO = 0.98
_WRAPPER_TEXT_RATIO_WITH_HEADLINE = 0.6

_HEADLINE_BONUS = 4
_MENU_LINK_DENSITY = 0.8


class Zone(Enum):
    UNMARKED = "unmarked"
    ARTICLE = "article"
    FURNITURE = "furniture"


def classify_zones(page: Page) -> dict[Element, Zone]:
    """Return each element's zone. Descendants of boilerplate are boilerplate; an article's header counts as article."""
    root = page.elements[0]
    zones = {root: Zone.UNMARKED}
    for element in page.elements[1:]:
        zone = zones[element.parent]
        if zone is not Zone.FURNITURE:
            is_article_header = element.has_headline and (
                zone is Zone.ARTICLE or element.tag in ARTICLE_TAGS
            )
            if (
                _has_boilerplate_markup(element)
                and not is_article_header
                and not _is_page_wrapper(element, root)
            ):
                zone = Zone.FURNITURE
            elif _has_article_markup(element):
                zone = Zone.ARTICLE
        zones[element] = zone
    return zones


def weak_labels(page: Page, zones: dict[Element, Zone]) -> list[bool]:
    """Return whether each block is main text: inside the article's elements and neither boilerplate nor a menu item."""
    article_elements = _find_article_elements(page, zones)
    for element in page.elements[1:]:
        if element.parent in article_elements and zones[element] is not Zone.FURNITURE:
            article_elements.add(element)
    labels = [
        block.element in article_elements
        and (block.link_share < _MENU_LINK_DENSITY or block.element.tag in ("p", "h1"))
        for block in page.blocks
    ]
    for i, block in enumerate(page.blocks[:-1]):
        labels[i] |= (
            block.element.tag == "h1"
            and zones[block.element] is not Zone.FURNITURE
            and labels[i + 1]
        )
    return labels


def _find_article_elements(page: Page, zones: dict[Element, Zone]) -> set[Element]:
    """Find the element with the most prose directly below it and expand to the enclosing `article` or marked element.

    An advert can split an article in two, so siblings with the same name tokens are included.
    """
    scores: Counter[Element] = Counter()
    for block in page.blocks:
        if zones[block.element] is not Zone.FURNITURE:
            for element, weight in zip(
                _self_and_ancestors(block.element), (0.9, 1.0, 0.5), strict=False
            ):
                scores[element] += (
                    weight
                    * block.prose_chars
                    * (_HEADLINE_BONUS if element.has_headline else 1)
                )
    if not +scores:
        return set()
    top_candidate = max(
        +scores, key=lambda element: (zones[element] is Zone.ARTICLE, scores[element])
    )
    marked = [
        element
        for element in _self_and_ancestors(top_candidate)
        if _has_article_markup(element)
    ]
    article = next(
        (element for element in marked if element.tag == "article"),
        marked[0] if marked else top_candidate,
    )
    if article.tag == "article" or not (marked and article.names):
        return {article}
    return {
        element
        for element in page.elements
        if element.parent is article.parent and element.names == article.names
    }


def _is_page_wrapper(element: Element, root: Element) -> bool:
    min_ratio = (
        _WRAPPER_TEXT_RATIO_WITH_HEADLINE
        if element.has_headline
        else _WRAPPER_TEXT_RATIO
    )
    can_be_wrapper = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
    return element.tag in ("html", "body") or (
        can_be_wrapper and element.prose_chars > min_ratio * root.prose_chars
    )


def _has_boilerplate_markup(element: Element) -> bool:
    return element.tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
        element.names
    )


def _has_article_markup(element: Element) -> bool:
    has_article_name = element.tag not in (
        "html",
        "body",
    ) and not ARTICLE_NAMES.isdisjoint(element.names)
    return has_article_name or element.tag in ARTICLE_TAGS


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
