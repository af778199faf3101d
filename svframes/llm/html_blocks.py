"""Split a web page into blocks of visible text with their DOM context. Malformed HTML never raises an error."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Page zones, inferred from the markup around a block.
UNMARKED, BOILERPLATE, FORM, MAIN, ARTICLE = range(5)

# Groups of HTML elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_ZONES = {"article": ARTICLE, "main": MAIN, "form": FORM} | dict.fromkeys(
    "aside dialog footer header menu nav".split(), BOILERPLATE
)

# Keywords that identify page sections in class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_MODIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"
# Matches a comment, a raw text element, a tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python rejects very long integer strings.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text with its link density and the enclosing element's tag, zone, index and parent index."""

    text: str
    link_share: float
    tag: str
    zone: int
    element: int
    parent: int


class _OpenElement(NamedTuple):
    """Parser state for an open element. Inline elements inherit the last four fields from their enclosing block."""

    name: str
    number: int
    hidden: bool
    in_link: bool
    tag: str
    zone: int
    element: int
    parent: int


def split_blocks(page: str) -> list[Block]:
    """Return the page's non-blank blocks in order, with character references decoded and whitespace collapsed.

    A class like ``sidebar-left`` or ``comments-open`` may describe the page layout rather than its own element. If no
    main content is found, the page is reparsed ignoring keywords on the first article ``h1`` and its ancestors.
    """
    parts = _MARKUP_PATTERN.split(page)
    parser = _parse_parts(parts, frozenset())
    if parser.around_title and all(block.zone < MAIN for block in parser.blocks):
        parser = _parse_parts(parts, parser.around_title)
    return parser.blocks


def _parse_parts(parts: list[str], ignore_keywords_for: frozenset[int]) -> _BlockParser:
    parser = _BlockParser(ignore_keywords_for)
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser


class _BlockParser:
    """Tracks open elements and groups text into blocks, skipping keywords on elements in ``ignore_keywords_for``."""

    def __init__(self, ignore_keywords_for: frozenset[int]) -> None:
        self.unnamed = ignore_keywords_for
        self.around_title: frozenset[int] = frozenset()
        self.blocks: list[Block] = []
        self.stack = [_OpenElement("", 0, False, False, "", UNMARKED, 0, -1)]
        self.places: dict[str, list[int]] = {}
        self.pieces: list[str] = []
        self.link_chars = self.n_elements = 0

    def add_text(self, text: str) -> None:
        if self.stack[-1].hidden:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.pieces.append(text)
        if self.stack[-1].in_link:
            self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(text, min(self.link_chars / len(text), 1.0), *self.stack[-1][-4:])
            )
        self.pieces, self.link_chars = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            while name in _CLOSED_BY.get(self.stack[-1].tag, ()):
                self.close(self.stack[-1].tag)
        if (
            name in _VOID_TAGS
            or name not in _BLOCK_TAGS
            and name != "a"
            and attributes.endswith("/")
        ):
            if name == "br":
                self.add_text(" ")
            return
        parent = self.stack[-1]
        keywords, hidden = (
            _parse_attributes(attributes, name) if attributes else (frozenset(), False)
        )
        self.n_elements += 1
        if self.n_elements in self.unnamed:
            keywords = frozenset()
        zone = (
            parent.zone
            if parent.tag == "pre" or self.places.get("code")
            else _resolve_zone(name, keywords, parent)
        )
        if name in _BLOCK_TAGS or zone != parent.zone:
            self.end_block()
            block_fields = (
                name if name in _BLOCK_TAGS else parent.tag,
                zone,
                self.n_elements,
                parent.element,
            )
        else:
            block_fields = parent[-4:]
        self.places.setdefault(name, []).append(len(self.stack))
        hidden = parent.hidden or hidden or name in _NON_TEXT_TAGS
        self.stack.append(
            _OpenElement(
                name,
                self.n_elements,
                hidden,
                parent.in_link or name == "a",
                *block_fields,
            )
        )
        if name == "h1" and self.places.get("article") and not self.around_title:
            self.around_title = frozenset(element.number for element in self.stack)

    def close(self, name: str) -> None:
        """Close the innermost open ``name`` element and its descendants. An unmatched end tag closes no element."""
        positions = self.places.get(name)
        if (
            name in _BLOCK_TAGS
            or positions
            and self.stack[positions[-1] - 1].element != self.stack[-1].element
        ):
            self.end_block()
        if positions:
            for _ in range(len(self.stack) - positions[-1]):
                self.places[self.stack.pop().name].pop()


def _parse_attributes(attributes: str, tag: str) -> tuple[frozenset[str], bool]:
    """Return an element's keywords and whether it is hidden. Heading ids are skipped, as they only repeat the text."""
    keywords, hidden = frozenset(), False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or name == "id" and tag not in HEADINGS:
            for token in value.split():
                token_words = {
                    word.lower() for word in _NAME_WORD_PATTERN.findall(token)
                }
                if not token_words & _MODIFIERS:
                    keywords |= token_words
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hidden = True
    return keywords, hidden


def _resolve_zone(name: str, keywords: frozenset[str], parent: _OpenElement) -> int:
    """Determine an element's zone from its tag name, keywords and parent.

    Only ``main`` overrides an inherited boilerplate zone, since teasers and comments often use ``article`` too. A form
    may wrap a whole page, and an article's header contains its title.
    """
    if not keywords and name not in _ZONES or name in ("html", "body"):
        return parent.zone
    if name == "main":
        return max(parent.zone, MAIN)
    if parent.zone == BOILERPLATE or keywords & _BOILERPLATE_WORDS:
        return BOILERPLATE
    if name == "header" or "header" in keywords:
        return (
            parent.zone if parent.zone == ARTICLE or name in HEADINGS else BOILERPLATE
        )
    keyword_zone = (
        MAIN if name in _BLOCK_TAGS and keywords & _CONTENT_WORDS else UNMARKED
    )
    return _ZONES.get(name, max(parent.zone, keyword_zone))
