"""A lenient HTML parser that implements enough of the standard to map text to its element.

Parsing is non-recursive and runs in linear time, even on malformed or deeply nested markup.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS.union(
    "address caption dd dt figcaption legend li p pre summary".split()
)
CONTAINERS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header
    hgroup main menu nav ol search section table tbody td tfoot th thead tr ul""".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS | {"hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Start tag -> (open elements it implicitly closes, scope elements that prevent it if opened later).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
# Commonly misnested end tags, mapped to the open elements that limit their scope.
END_TAG_SCOPES = dict.fromkeys("b em font i small span strong u".split(), CONTAINERS)
END_TAG_SCOPES["div"] = frozenset({"table"})

MARKUP_PATTERN = re.compile(
    rf"""<(?:
        ({"|".join(RAW_TEXT_TAGS)}) (?=[\s/>]) .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )
      | (/?) ([a-z][^\s/>]*+) ( (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integers with thousands of digits. Eight already exceed the maximum code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning `pieces[first:last]`. `parent` is an index into `Page.elements`."""

    tag: str
    attributes: str
    parent: int
    in_link: bool
    first: int
    last: int = 0


@dataclass
class Page:
    """Elements in document order (body first), and text fragments with their element's index.

    A None in `pieces` marks a block boundary. Scripts, styles and comments are excluded.
    """

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", -1, False, 0)]
    )
    pieces: list[tuple[int, str] | None] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into an element tree, tolerating missing or unmatched end tags."""
    builder = _TreeBuilder()
    leading_text, *parts = MARKUP_PATTERN.split(
        LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix(BYTE_ORDER_MARK))
    )
    builder.add_text(leading_text)
    for _, is_end_tag, tag, attributes, text in zip(
        *[iter(parts)] * (MARKUP_PATTERN.groups + 1)
    ):
        if tag and (tag := tag.lower()) not in DOCUMENT_TAGS:
            if is_end_tag:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        if text:
            builder.add_text(text)
    builder.close_from(0)
    return builder.page


class _TreeBuilder:
    """Builds a `Page`, tracking the stack of open elements and each tag's depths in that stack."""

    def __init__(self):
        self.page, self.open = Page(), [0]
        self.depths: dict[str, list[int]] = defaultdict(lambda: [-1], body=[-1, 0])

    def add_text(self, text: str) -> None:
        self.page.pieces.append((self.open[-1], unescape(text)))

    def start(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        pieces = self.page.pieces
        if tag in BLOCKS:
            self.end("p")
        elif tag == "br":
            pieces.append(None)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._deepest, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self.close_from(close_depth)
        parent = self.open[-1]
        in_link = elements[parent].in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        elements.append(
            Element(tag, attributes, parent, in_link, len(pieces), len(pieces))
        )
        if tag not in VOID_TAGS and (
            tag in BLOCKS or tag == "a" or not attributes.endswith("/")
        ):
            self.depths[tag].append(len(self.open))
            self.open.append(len(elements) - 1)

    def end(self, tag: str) -> None:
        depth = self._deepest(HEADINGS) if tag in HEADINGS else self.depths[tag][-1]
        is_misnested = depth < len(self.open) - 1
        if depth > 0 and not (
            is_misnested and depth < self._deepest(END_TAG_SCOPES.get(tag, ()))
        ):
            self.close_from(depth)
        if tag in BLOCKS:
            self.page.pieces.append(None)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.page.elements[self.open.pop()]
            element.last = len(self.page.pieces)
            self.depths[element.tag].pop()

    def _deepest(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max([-1, *(self.depths[tag][-1] for tag in tags)])
