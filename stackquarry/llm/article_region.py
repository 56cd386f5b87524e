"""Heuristic detection of a page's article region, used as a feature by the block classifier."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from stackquarry.llm.html_blocks import HEADING_TAGS, Element, TextBlock

# Score multiplier for text in a container marked up as an article or as main content.
_ARTICLE_MARKUP_BOOST = 4


class ArticleRegion(NamedTuple):
    """The ``elements`` of the likely article, and whether it is explicitly marked up as one."""

    elements: set[Element]
    is_marked: bool


def find_article_region(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> ArticleRegion:
    """Find the container with the most body text, and extend it with the article's other sections and its title."""
    article_roots = {None: None}
    main_roots = {None: None}
    is_marked = {None: False}
    for element in elements:
        parent_root = article_roots[element.parent]
        is_new_root = element.is_article and (
            not parent_root or element.tag == "article" != parent_root.tag
        )
        article_roots[element] = element if is_new_root else parent_root
        main_roots[element] = element if element.is_main else main_roots[element.parent]
        is_marked[element] = (
            is_marked[element.parent] or element.is_article or element.is_article_part
        )

    content_blocks = [block for block in blocks if not block.element.is_furniture]
    scores = Counter({elements[0]: 0})
    marked_containers = set()
    prose_containers = set()
    for block in content_blocks:
        element = block.element
        container = article_roots[element] or (
            element if _is_text_container(element) else element.box
        )
        boost = (
            _ARTICLE_MARKUP_BOOST if is_marked[element] or main_roots[element] else 1
        )
        scores[container] += boost * len(block.text) * (1 - block.link_share)
        marked_containers.update([container] * is_marked[element])
        prose_containers.update(
            [container] * (element.tag == "p" and block.link_share < 0.5)
        )
    # An article that contains the title takes priority, regardless of its length.
    titled_articles = {
        article_roots[block.element]
        for block in content_blocks
        if block.element.tag == "h1"
    }
    best = max(
        scores, key=lambda container: (container in titled_articles, scores[container])
    )

    roots = {best}
    if not best.is_article:
        roots.add(main_roots[best] or best)
        roots.update(
            container
            for container in prose_containers
            if _have_matching_ancestry(container, best)
        )
        if best in marked_containers:
            roots.update(
                element
                for element in elements
                if element.is_article_part and not article_roots[element]
            )
    region = _with_descendants(roots, elements)
    return ArticleRegion(
        (
            region
            if best.is_article
            else region | _find_preceding_title(region, content_blocks)
        ),
        best in marked_containers,
    )


def _is_text_container(element: Element) -> bool:
    """Check whether an element with direct text counts as a container rather than as a block of its parent."""
    return (
        element.tag in ("html", "main", "td")
        or element.tag == "div"
        and element.box.tag == "html"
    )


def _have_matching_ancestry(first: Element, second: Element) -> bool:
    """Check whether two elements have the same tags and classes at every level up to their common ancestor."""
    while first is not second:
        if (
            not first
            or not second
            or (first.tag, first.classes) != (second.tag, second.classes)
        ):
            return False
        first, second = first.parent, second.parent
    return True


def _with_descendants(roots: set[Element], elements: Sequence[Element]) -> set[Element]:
    for element in elements:
        if element.parent in roots:
            roots.add(element)
    return roots


def _find_preceding_title(
    region: set[Element], blocks: Sequence[TextBlock]
) -> set[Element]:
    """Find the last ``h1`` before the region, unless the region starts with its own heading."""
    title = set()
    for block in blocks:
        if block.element in region:
            return set() if block.element.tag in HEADING_TAGS else title
        if block.element.tag == "h1":
            title = {block.element}
    return set()
