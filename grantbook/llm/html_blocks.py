"""Parse HTML into text blocks in linear time, even when the markup is malformed."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    """address article aside body center details dialog div fieldset footer form header html main
    menu nav section""".split()
)
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary table
    tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i mark s small span strong sub sup tt u".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("a", "p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Python rejects integers with thousands of digits, and eight digits already exceed any code point.
_LONG_CHAR_REFERENCE_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``container`` is its nearest layout container: itself or an ancestor."""

    tag: str
    attributes: str = ""
    parent: Element | None = None
    container: Element | None = None
    block_tag: str = ""
    is_link: bool = False


class TextBlock(NamedTuple):
    """Text between two block boundaries, with its link density and enclosing element."""

    text: str
    link_density: float
    element: Element


class ParsedPage:
    """A page's ``blocks`` and ``elements`` in document order, with parents before their children.

    Text inside an inline element that matches ``is_skipped`` is excluded from its block.
    """

    def __init__(self, markup: str, is_skipped: Callable[[Element], bool]):
        self.blocks: list[TextBlock] = []
        self.elements = [Element("")]
        self._current = self.elements[0].container = self.elements[0]
        self._open: Counter[str] = Counter()
        self._is_skipped = is_skipped
        self._skipping = None
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(markup[position:])
        self._end_block()

    def _text(self, escaped_text: str) -> None:
        if self._skipping is None:
            text = html.unescape(
                _LONG_CHAR_REFERENCE_PATTERN.sub(r"&#\1", escaped_text)
            )
            self._pieces.append(text)
            self._linked += len(" ".join(text.split())) if self._current.is_link else 0
            self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        while self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ("p",) if tag in _BLOCK_TAGS else ()
        ):
            self._leave()
        if tag in _VOID_TAGS or (tag in _FORMATTING_TAGS and not attributes):
            return
        if attributes.endswith("/") and tag != "a":
            return
        parent = self._current
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        element = Element(tag, attributes, parent, parent.container, block_tag, is_link)
        if tag in _CONTAINER_TAGS:
            element.container = element
        elif (
            tag not in _BLOCK_TAGS
            and self._skipping is None
            and self._is_skipped(element)
        ):
            self._skipping = element
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            while self._leave() != tag:
                continue

    def _leave(self) -> str:
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        if closed_element is self._skipping:
            self._skipping = None
        return closed_element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(text, min(1.0, self._linked / len(text)), self._current)
            )
        self._pieces, self._linked, self._after_break = [], 0, False
