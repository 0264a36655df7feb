"""Locate a page's main content from its markup. Text ratios alone cannot separate it from comments, which are also prose."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from itertools import pairwise

from carewalk.llm.element_names import ARTICLE_NAMES, BOILERPLATE_NAMES
from carewalk.llm.html_blocks import HEADINGS, LANDMARKS, Block, Element

# Tags that mark boilerplate around an article, and headings that start a boilerplate section.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"((\d+|no|readers?'?|user) )?comments?( \(\d+\))?|\d+ (repl(y|ies)|responses?)( to .*)?"
    r"|(add|leave|post) a (comment|reply)|(related|more|popular|recent) (articles|news|posts|stories)"
    r"|you (may|might) also like|advertisement|sponsored( content| links)?|share this( article| post)?",
    re.IGNORECASE,
)
# Weight for text that is probably, but not certainly, outside the main content.
_LOW_CONFIDENCE_WEIGHT = 0.05
_MAX_BYLINE_LENGTH = 60
# A single paragraph next to the headline with less than this fraction of the page's prose is a lead, not the body.
_LEAD_SHARE = 0.15
_WRAPPER_TAGS = (*LANDMARKS, "div", "section")
_SUBHEADINGS = HEADINGS - {"h1"}


def analyse_layout(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[float], set[Element]]:
    """Return the weight of each element and the sections of the main content.

    The weight is 1 inside the main content, 0 inside boilerplate, and low where the classification is uncertain.
    """
    markup_boilerplate = _find_boilerplate(elements, blocks)
    heading_boilerplate = _find_boilerplate_by_heading(
        elements,
        _exclude_blocks(
            blocks, _propagate_to_descendants(elements, markup_boilerplate)
        ),
    )
    boilerplate_mask = _propagate_to_descendants(
        elements, markup_boilerplate | heading_boilerplate
    )
    blocks = _exclude_blocks(blocks, boilerplate_mask)
    post_mask = _propagate_to_descendants(
        elements,
        _find_posts(elements, blocks) | _find_nested_articles(elements, blocks),
    )
    main_content = _find_main_content(elements, _exclude_blocks(blocks, post_mask))
    content_mask = _propagate_to_descendants(
        elements, {main_content} | _find_headline_above(elements, blocks, main_content)
    )
    outside_weight = 0.0 if main_content.tag in LANDMARKS else _LOW_CONFIDENCE_WEIGHT
    weights = [
        (
            0.0
            if in_boilerplate
            else (
                outside_weight
                if not in_content
                else _LOW_CONFIDENCE_WEIGHT if in_post else 1.0
            )
        )
        for in_boilerplate, in_content, in_post in zip(
            boilerplate_mask, content_mask, post_mask
        )
    ]
    return weights, _find_sections(
        elements,
        [block for block in blocks if weights[block.element.number] == 1],
        main_content,
    )


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements whose tag or names mark them as boilerplate.

    Markers are ignored on an article's header and on a wrapper around the main content, such as a page-wide form or a
    "left-sidebar-layout". A wrapper either contains the main element, or has more prose than the unmarked part of the
    page and also contains the headline or nested boilerplate. Page builders label everything a widget, including the
    main content.
    """
    markers = {
        element: matched
        for element in elements
        if (
            matched := element.names & BOILERPLATE_NAMES
            | {element.tag} & _BOILERPLATE_TAGS
        )
    }
    unmarked_blocks = _exclude_blocks(
        blocks, _propagate_to_descendants(elements, markers)
    )
    prose_chars = _count_prose_chars(elements, blocks)
    unmarked_chars = _count_prose_chars(elements, unmarked_blocks)[0]
    content_is_unmarked = (
        unmarked_chars and _count_headlines(elements, unmarked_blocks)[0]
    )
    n_headlines = _count_headlines(elements, blocks)
    n_headings = _count_unlinked_headings(elements, blocks)
    n_main_tags = _sum_subtrees(
        elements, ((element, element.tag == "main") for element in elements)
    )
    n_marked = _sum_subtrees(elements, ((element, 1) for element in markers))
    in_article = _propagate_to_descendants(
        elements,
        {
            element
            for element in elements
            if element.tag in LANDMARKS or element.names & ARTICLE_NAMES
        },
    )

    def is_exempt(element: Element) -> bool:
        index = element.number
        if markers[element] == {"header"}:
            return in_article[index] and n_headlines[index] + n_headings[index] > 0
        if markers[element] == {"widget"}:
            return not content_is_unmarked and (
                n_headlines[index] > 0
                or unmarked_chars < _LEAD_SHARE * prose_chars[index]
            )
        is_layout_wrapper = (
            markers[element] <= {"form", "sidebar"}
            and n_marked[index] > 1
            and not unmarked_chars
        )
        return (
            (n_headlines[index] > 0 or is_layout_wrapper)
            and prose_chars[index] > unmarked_chars
            and not content_is_unmarked
        )

    return {
        element
        for element in markers
        if not n_main_tags[element.number] and not is_exempt(element)
    }


def _find_boilerplate_by_heading(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return boilerplate headings that follow body text, and their siblings up to a heading of equal or higher rank."""
    boilerplate_headings, body_started = set(), False
    for block in blocks:
        if block.element.tag == "h1":
            body_started = False
        elif block.element.tag not in HEADINGS:
            body_started = body_started or not _is_byline(block)
        elif body_started and _BOILERPLATE_HEADING_PATTERN.fullmatch(
            block.text.rstrip(":")
        ):
            boilerplate_headings.add(block.element)

    n_headlines = _count_headlines(elements, blocks)
    open_rank_by_parent = {}
    boilerplate = set()
    for element in elements:
        starts_section = (
            element.tag in HEADINGS
            and element.tag <= open_rank_by_parent.get(element.parent, "")
        )
        if element in boilerplate_headings:
            open_rank_by_parent[element.parent] = element.tag
        elif starts_section or n_headlines[element.number]:
            open_rank_by_parent.pop(element.parent, None)
        if element.parent in open_rank_by_parent:
            boilerplate.add(element)
    return boilerplate


def _find_nested_articles(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return nested article elements without a headline, which is the HTML convention for user comments."""
    articles = {element for element in elements if element.tag == "article"}
    in_article = _propagate_to_descendants(elements, articles)
    n_headlines = _count_headlines(elements, blocks)
    return {
        article
        for article in articles
        if in_article[article.parent.number] and not n_headlines[article.number]
    }


def _find_main_content(elements: list[Element], blocks: list[Block]) -> Element:
    """Return the article or main element, else the innermost element with a headline and a body, else the root."""
    prose_chars = _count_prose_chars(elements, blocks)
    n_headlines = _count_headlines(elements, blocks)
    n_headings = _count_unlinked_headings(elements, blocks)
    body_blocks = (
        block
        for block in blocks
        if block.element.tag not in HEADINGS and not _is_byline(block)
    )
    n_paragraphs = _sum_subtrees(
        elements, ((block.element, 1) for block in body_blocks)
    )

    def is_teaser(element: Element) -> bool:
        return 2 * prose_chars[element.number] <= prose_chars[0] and not (
            n_headings[element.number] and n_paragraphs[element.number] > 1
        )

    with_headline = [
        element
        for element in elements
        if prose_chars[element.number] and n_headlines[element.number]
    ]
    landmarks = [element for element in with_headline if element.tag in LANDMARKS] or [
        element
        for element in elements
        if element.tag in LANDMARKS and not is_teaser(element)
    ]

    def has_body(element: Element) -> bool:
        return n_paragraphs[element.number] >= (
            2 if prose_chars[element.number] < _LEAD_SHARE * prose_chars[0] else 1
        )

    candidates = landmarks or list(filter(has_body, with_headline))
    n_candidates = _sum_subtrees(elements, ((element, 1) for element in candidates))
    innermost = [element for element in candidates if n_candidates[element.number] == 1]
    return max(
        innermost,
        key=lambda element: (
            n_headings[element.number] > 0,
            prose_chars[element.number],
        ),
        default=elements[0],
    )


def _find_sections(
    elements: list[Element], blocks: list[Block], main_content: Element
) -> set[Element]:
    """Return wrappers, at any depth, whose own blocks are body text or a titled section, not just links or a label.

    If neither a landmark nor a headline identifies the main content, only titled section elements are returned.
    """
    wrappers = [elements[0]]
    for element in elements[1:]:
        wrappers.append(
            element
            if element.tag in _WRAPPER_TAGS or element is main_content
            else wrappers[element.parent.number]
        )

    def is_text(block: Block) -> bool:
        return block.element.tag not in HEADINGS and 2 * block.linked < len(block.text)

    section_starts = (
        pair
        for pair in pairwise(blocks)
        if pair[0].element.tag in _SUBHEADINGS and not pair[0].linked
    )
    titled_wrappers = {
        wrappers[block.element.number]
        for pair in section_starts
        if is_text(pair[1])
        for block in pair
    }
    if main_content.tag not in LANDMARKS and not any(
        block.element.tag == "h1" for block in blocks
    ):
        return {wrapper for wrapper in titled_wrappers if wrapper.tag == "section"}

    text_lengths, prose_wrappers = Counter(), set()
    for block in filter(is_text, blocks):
        wrapper = wrappers[block.element.number]
        text_lengths[wrapper] += len(block.text)
        if text_lengths[wrapper] > _MAX_BYLINE_LENGTH or (
            main_content.tag in LANDMARKS and not _is_byline(block)
        ):
            prose_wrappers.add(wrapper)
    return titled_wrappers | prose_wrappers


def _find_headline_above(
    elements: list[Element], blocks: list[Block], main_content: Element
) -> set[Element]:
    """Return the headline directly before the main content, unless the content starts with its own heading."""
    in_content = _propagate_to_descendants(elements, {main_content})
    first = next(
        (
            index
            for index, block in enumerate(blocks)
            if in_content[block.element.number]
        ),
        0,
    )
    if (
        first
        and blocks[first - 1].element.tag == "h1"
        and blocks[first].element.tag not in HEADINGS
    ):
        return {blocks[first - 1].element}
    return set()


def _find_posts(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """The entries of an unmarked thread: like siblings that each have a byline and then text, but no headline."""
    first_blocks: dict[Element, Block] = {}
    for block in blocks:
        element = block.element
        while element is not None and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    n_blocks = _sum_subtrees(elements, ((block.element, 1) for block in blocks))
    n_headlines = _count_headlines(elements, blocks)

    def is_post(element: Element) -> bool:
        first_block = first_blocks[element]
        is_structural = (
            first_block.element.tag in HEADINGS
            or first_block.element.tag in ("td", "th", "li", "dt")
        )
        return (
            _is_byline(first_block)
            and not is_structural
            and n_blocks[element.number] > 1
            and not n_headlines[element.number]
        )

    group_keys = {
        element: (element.parent, element.tag, element.names)
        for element in first_blocks
    }
    posts = [element for element in first_blocks if is_post(element)]
    n_siblings = Counter(group_keys.values())
    n_posts = Counter(group_keys[element] for element in posts)
    return {
        element
        for element in posts
        if 1 < n_posts[group_keys[element]] == n_siblings[group_keys[element]]
    }


def _is_byline(block: Block) -> bool:
    return len(block.text) <= _MAX_BYLINE_LENGTH and block.text[-1] not in ".!?"


def _count_prose_chars(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Count the characters in each element's subtree, excluding links and headings."""
    prose_blocks = (block for block in blocks if block.element.tag not in HEADINGS)
    return _sum_subtrees(
        elements,
        ((block.element, len(block.text) - block.linked) for block in prose_blocks),
    )


def _count_headlines(elements: list[Element], blocks: list[Block]) -> list[int]:
    return _sum_subtrees(
        elements, ((block.element, block.element.tag == "h1") for block in blocks)
    )


def _count_unlinked_headings(elements: list[Element], blocks: list[Block]) -> list[int]:
    """Count the headings of any rank that contain no link text in each element's subtree."""
    headings = (block for block in blocks if block.element.tag in HEADINGS)
    return _sum_subtrees(
        elements, ((block.element, not block.linked) for block in headings)
    )


def _exclude_blocks(blocks: list[Block], excluded: list[bool]) -> list[Block]:
    return [block for block in blocks if not excluded[block.element.number]]


def _sum_subtrees(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> list[int]:
    """Sum the values over each element and all of its descendants."""
    totals = [0] * len(elements)
    for element, value in values:
        totals[element.number] += value
    for element in reversed(elements[1:]):
        totals[element.parent.number] += totals[element.number]
    return totals


def _propagate_to_descendants(
    elements: list[Element], roots: Container[Element]
) -> list[bool]:
    """Return a mask that is true for the elements in `roots` and all of their descendants."""
    mask = [elements[0] in roots]
    for element in elements[1:]:
        mask.append(element in roots or mask[element.parent.number])
    return mask
