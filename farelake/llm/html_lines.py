"""Parse HTML into text lines, one per block, each classified by its enclosing markup.

The parser accepts any string. Unclosed elements are closed with their parent, unmatched end tags are
ignored, and an unterminated comment, script or tag consumes the rest of the page.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones, ordered from least to most likely to be main content. FURNITURE is boilerplate.
FURNITURE, FORM, MAIN_HEADER, ARTICLE_HEADER, UNMARKED, MAIN, ARTICLE = range(7)

# A header inside the main content contains the headline as well as bylines and buttons.
_HEADER_ZONE_BY_PARENT = {MAIN: MAIN_HEADER, ARTICLE: ARTICLE_HEADER}
_PARENT_ZONE_BY_HEADER = {
    header: zone for zone, header in _HEADER_ZONE_BY_PARENT.items()
}

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by parsing behavior.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th".split())
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(f"</{name}", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}

# Tags and class, id or role keywords used to classify page zones.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Skip names such as "has-sidebar" or "tag-social", which describe an element's contents rather than its role.
_ATTRIBUTE_KEYWORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+|([a-z]+)")


class Line(NamedTuple):
    """The ``text`` of a block element, with its ``tag`` and the sequence number of its ``parent`` element.

    ``kind`` is a hash of the block's ancestor tags and attributes. ``common_depth`` is the number of
    elements that enclose both this line and the previous one.
    """

    text: str
    zone: int
    tag: str
    parent: int
    kind: int
    common_depth: int
    is_links: bool


class _Element(NamedTuple):
    name: str
    number: int
    route: int
    zone: int
    block: str
    block_parent: int
    block_kind: int


def _extract_attribute_keywords(attributes: str) -> set[str]:
    keywords = set()
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in ("class", "id", "role", "itemprop"):
            keywords.update(_ATTRIBUTE_KEYWORD.findall(value))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            return set(_BOILERPLATE_KEYWORDS)
    return keywords


def _classify_zone(name: str, attributes: str, parent_zone: int) -> int:
    if name == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or name in _BOILERPLATE_TAGS:
        return FURNITURE
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and name not in ("html", "body")
        else ()
    )
    if not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
        return FURNITURE
    if name == "article":
        # Treat nested articles as boilerplate, since HTML uses them for comments on the outer article.
        return FURNITURE if parent_zone == ARTICLE else ARTICLE
    if name in HEADING_TAGS:
        return _PARENT_ZONE_BY_HEADER.get(parent_zone, parent_zone)
    if name == "header" or "header" in keywords:
        return (
            parent_zone
            if parent_zone in _PARENT_ZONE_BY_HEADER
            else _HEADER_ZONE_BY_PARENT.get(parent_zone, FURNITURE)
        )
    if name == "form":
        return FORM
    return (
        MAIN
        if parent_zone == UNMARKED and not _MAIN_CONTENT_KEYWORDS.isdisjoint(keywords)
        else parent_zone
    )


class _PageParser:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", 0, 0, UNMARKED, "", 0, 0)]
        self._depths: Counter[str] = Counter()
        self._elements = 0
        self._pieces: list[str] = []
        self._holder: _Element | None = None
        self._linked = 0
        self._least_depth = 0

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.zone < UNMARKED:
            return
        self._pieces.append(unescape(raw_text))
        if not raw_text.isspace():
            self._holder = self._holder or element
            self._linked += len(self._pieces[-1].strip()) if self._depths["a"] else 0

    def end_line(self) -> None:
        if self._holder and (text := " ".join("".join(self._pieces).split())):
            *_, zone, block, parent, kind = self._holder
            self.lines.append(
                Line(
                    text,
                    zone,
                    block,
                    parent,
                    kind,
                    self._least_depth,
                    self._linked > 0.6 * len(text),
                )
            )
            self._least_depth = len(self._open)
        self._pieces, self._holder, self._linked = [], None, 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            self.end("p")
        if name == "a" or name in _SIBLING_CLOSED_TAGS and self._open[-1].block == name:
            self.end(name)
        if name in _VOID_TAGS or attributes.endswith("/") and name != "a":
            return
        parent = self._open[-1]
        self._elements += 1
        self._depths[name] += 1
        block_fields = (
            (name, parent.number, parent.route) if name in _BLOCK_TAGS else parent[-3:]
        )
        path_hash = zlib.crc32(f"{name}{attributes}".encode(), parent.route)
        self._open.append(
            _Element(
                name,
                self._elements,
                path_hash,
                _classify_zone(name, attributes, parent.zone),
                *block_fields,
            )
        )

    def end(self, name: str) -> None:
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            closed_tag = self._open.pop().name
            self._depths[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
            self._least_depth = min(self._least_depth, len(self._open))


def extract_text_lines(html: str) -> list[Line]:
    """Extract the lines not excluded by their markup, decoding HTML entities and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups("")
        name = name.lower()
        if closing:
            parser.end(name)
        elif name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, position)
            position = end_match.start() if end_match else len(html)
        elif name:
            parser.start(name, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines
