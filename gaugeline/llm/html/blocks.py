"""Parse a page into a sequence of leaf text blocks, each linked to its node in the tree of block-level elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr link meta param track".split())
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)

# The open elements that each start tag implicitly closes, in addition to `p`, which any block element closes.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, raw text element, tag or declaration. Unterminated markup extends to the end of the page,
# so nothing is scanned twice. The standard library's parser raises on some such pages and is quadratic on others.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}+;?")
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its class, id and role tokens, and content statistics that include its descendants."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    prose_chars: int = 0
    has_headline: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    element: Element
    link_share: float

    @property
    def prose_chars(self) -> int:
        return round(len(self.text) * (1 - self.link_share))


class Page(NamedTuple):
    """Elements and blocks in document order. The first element is a synthetic root that contains all others."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse any string as HTML. Unclosed and unmatched tags are tolerated, and `<br>` ends a block."""
    source = _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", source)
    parser, offset = _PageParser(), 0
    for markup in _MARKUP.finditer(source):
        parser.add_text(source[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            parser.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            parser.start_tag(markup["tag"].lower(), markup["attributes"])
    parser.add_text(source[offset:])
    parser.end_block()
    for element in reversed(parser.page.elements[1:]):
        element.parent.prose_chars += element.prose_chars
        element.parent.has_headline |= element.has_headline
    return parser.page


class _PageParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self._open = [Element("", (), None)]
        self._open_tags: Counter[str] = Counter()
        self._unshown = 0
        self._in_link = False
        self._pieces: list[str] = []
        self._link_chars = 0
        self.page = Page(self._open.copy(), [])

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            return
        if tag not in _SKIPPED_TAGS and not self._unshown:
            self.end_block()
            while tag != "br" and (
                self._open[-1].tag == "p"
                or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_innermost()
        if tag not in _VOID_TAGS and not (
            tag in _SKIPPED_TAGS and attributes.endswith("/")
        ):
            element = Element(
                tag,
                _extract_name_tokens(attributes),
                self._open[-1],
                has_headline=tag == "h1",
            )
            self.page.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            self._unshown += tag in _SKIPPED_TAGS

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def add_text(self, source: str) -> None:
        if source and not self._unshown:
            self._pieces.append(html.unescape(source))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(
                    text, self._open[-1], min(self._link_chars / len(text), 1.0)
                )
                block.element.prose_chars += block.prose_chars
                self.page.blocks.append(block)
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        if not self._unshown:
            self.end_block()
            self._in_link = False
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._unshown -= tag in _SKIPPED_TAGS
        return tag


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    tokens = []
    for raw_attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = raw_attribute.lower()
        if attribute in ("class", "id", "role", "itemprop"):
            tokens += map(str.lower, _NAME_TOKEN.findall(value))
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE.search(value)
        ):
            tokens.append("hidden")
    return tuple(tokens)
