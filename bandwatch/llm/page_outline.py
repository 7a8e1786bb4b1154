"""Lenient parsing of HTML, including malformed markup, into block elements and text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag names grouped by their HTML layout and closing rules.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body tbody thead tfoot".split())
_CLOSED_BY = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "tr",
}
_SCOPE_TAGS = frozenset("ul ol menu dl table".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_NON_RENDERED_TAG_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|noframes"
)
_TOKEN_PATTERN = re.compile(
    rf"""([^<]+)
    |<({_NON_RENDERED_TAG_PATTERN})(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>(?:[^<]++|<(?!/\2[\s/>]))*+(?:<[^>]*+>?)?
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
    |<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?
    |(<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the index range of the text blocks it contains."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    first_block: int
    end_block: int = 0


@dataclass(slots=True, eq=False)
class TextBlock:
    """Whitespace-normalized text between two block boundaries."""

    element: Element
    text: str
    linked_chars: int


@dataclass(slots=True)
class Outline:
    """A page's block elements in pre-order and its text blocks in document order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", {}, None, 0)]
    )
    blocks: list[TextBlock] = field(default_factory=list)


class OutlineParser:
    """Parser for one page. Drops text in inline elements matching ``is_skipped(tag, attributes)``.

    A single ``<br>`` becomes a space, and two in a row end the text block.
    """

    def __init__(self, is_skipped: Callable[[str, dict[str, str]], bool]) -> None:
        self._is_skipped = is_skipped
        self._outline = Outline()
        self._current = self._outline.elements[0]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._is_after_break = False
        self._link_within: Element | None = None
        self._skipped_tag = ""
        self._skipped_depth = 0
        self._skipped_within = None

    def read(self, html: str) -> Outline:
        for text, _, slash, tag, raw_attributes, bracket in _TOKEN_PATTERN.findall(
            html
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attributes)
            elif (text or bracket) and not self._skipped_depth:
                if "&" in text:
                    text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
                self._parts.append(text or bracket)
                self._is_after_break = self._is_after_break and text.isspace()
                if self._link_within:
                    self._linked_chars += len(text.strip())
        self._end_block()
        while self._current:
            self._close()
        return self._outline

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        matches = _ATTRIBUTE_PATTERN.findall(raw_attributes) if raw_attributes else ()
        attributes = {
            name.lower(): "".join(value_groups) for name, *value_groups in matches
        }
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied_by(tag)
            self._current = Element(
                tag, attributes, self._current, len(self._outline.blocks)
            )
            self._outline.elements.append(self._current)
            self._n_open[tag] += 1
        elif tag == "hr" or (tag == "br" and self._is_after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._is_after_break = True
        elif (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (raw_attributes.endswith("/") and tag != "a")
        ):
            pass
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif self._is_skipped(tag, attributes):
            self._skipped_tag, self._skipped_depth, self._skipped_within = (
                tag,
                1,
                self._current,
            )
        elif tag == "a" and "href" in attributes:
            self._link_within = self._current

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
                tag = self._current.tag
            if self._n_open[tag] or tag == "p":
                self._end_block()
            while self._n_open[tag] and self._close() != tag:
                pass
        elif self._skipped_depth:
            self._skipped_depth -= tag == self._skipped_tag
        elif tag == "a":
            self._link_within = None

    def _close_implied_by(self, tag: str) -> None:
        if self._current.tag == "p" or (
            self._current.tag in HEADING_TAGS and tag != "div"
        ):
            self._close()
        if tag in _CLOSED_BY and any(
            self._n_open[sibling_tag] for sibling_tag in _CLOSED_BY[tag].split()
        ):
            sibling_tags = _CLOSED_BY[tag].split()
            element = self._current
            while element.tag not in sibling_tags and element.tag not in _SCOPE_TAGS:
                element = element.parent
            while element.tag in sibling_tags and self._current is not element.parent:
                self._close()

    def _close(self) -> str:
        """Close the current element and any unclosed inline elements in it, and return its tag."""
        element, self._current = self._current, self._current.parent
        element.end_block = len(self._outline.blocks)
        self._n_open[element.tag] -= 1
        if element is self._link_within:
            self._link_within = None
        if element is self._skipped_within:
            self._skipped_depth = 0
        return element.tag

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                linked_chars = min(self._linked_chars, len(text))
                self._outline.blocks.append(
                    TextBlock(self._current, text, linked_chars)
                )
            self._parts, self._linked_chars = [], 0
