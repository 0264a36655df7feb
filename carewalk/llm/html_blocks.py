"""Parse HTML into visible text blocks, each with its chain of ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from carewalk.llm.element_names import ADVERT_NAMES, BOILERPLATE_NAMES, element_names

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARKS = ("article", "main")
# Elements that start a new text block. All others are inline and excluded from tag paths.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
# Elements without an end tag, and elements whose content is not body text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Inline elements that are skipped if their attributes identify them as adverts.
_ADVERT_CONTAINER_TAGS = ("ins", "small", "span")
# Maps a start tag to the tags it implicitly closes and the ancestor tags that bound the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Common CSS classes for screen-reader-only text.
_HIDDEN_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(sr-only|screen-reader-text|visually-?hidden)"
)
# Python rejects integer strings with thousands of digits, so overlong character references are truncated.
# Eight significant digits are enough to keep an invalid code point out of range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element. `names` comes from `element_names`, and `number` is its index in document order."""

    tag: str
    names: frozenset[str]
    parent: Element | None
    number: int


@dataclass
class Block:
    """Whitespace-normalized text, its innermost enclosing block element, and its count of link text characters."""

    text: str
    element: Element
    linked: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and text blocks in document order, with the root element first.

    Malformed markup is repaired using an approximation of browser error recovery.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.blocks


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    classes = attributes.get("class") or ""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(style) or _HIDDEN_CLASS_PATTERN.search(classes)
    )


@dataclass
class _OpenTag:
    """An open block or inline tag and the parser state for the text inside it."""

    tag: str
    element: Element
    is_block: bool
    unread: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", frozenset(), None, 0)]
        self.blocks: list[Block] = []
        self._stack = [
            _OpenTag("", self.elements[0], is_block=True, unread=False, linked=False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        # Ignore heading ids, which repeat the heading text and can contain any keyword.
        names = element_names(
            tag, attributes | {"id": None} if tag in HEADINGS else attributes
        )
        is_block = tag in _BLOCK_TAGS or (
            "-" in tag and bool(names & BOILERPLATE_NAMES)
        )
        if is_block or tag in ("br", "hr"):
            self._end_implied(tag)
            if not self._stack[-1].unread:
                self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._stack[-1]
        if is_block:
            semantic_tag = (
                attributes["role"]
                if attributes.get("role") in LANDMARKS and tag in ("div", "section")
                else tag
            )
            self.elements.append(
                Element(semantic_tag, names, parent.element, len(self.elements))
            )
        is_inline_advert = tag in _ADVERT_CONTAINER_TAGS and bool(names & ADVERT_NAMES)
        is_skipped = (
            parent.unread
            or tag in _SKIPPED_TAGS
            or is_inline_advert
            or _is_hidden(attributes)
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenTag(
                tag,
                self.elements[-1] if is_block else parent.element,
                is_block,
                is_skipped,
                in_link,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._stack[-1].element.tag in HEADINGS:
            tag = self._stack[-1].element.tag
        while self._open_tags[tag]:
            if self._stack[-1].is_block and not self._stack[-1].unread:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._stack[-1].linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        if tag != "br" and self._stack[-1].element.tag == "p":
            self.handle_endtag("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            nearest_tag = next(
                entry.tag
                for entry in reversed(self._stack)
                if entry.tag in tags_to_close or entry.tag in scope_tags
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._stack[-1].element, min(self._linked, len(text)))
            )
        self._parts, self._linked = [], 0
