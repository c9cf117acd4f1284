"""Composite text density (Sun, Song and Liao, 2011) for every element of a page.

An element's density is its characters per tag, penalized by its link ratio. Text that is hidden,
mostly links or inside a boilerplate tag is excluded. A class or id is a much weaker signal
(consider `ad-free` or `binary-search`), so it only raises a block's boilerplate score, `doubt`.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from stargauge.llm.html_tree import BLOCKS, CONTAINERS, HEADINGS, Element, Page

# Tags, and keywords in a class, id or role, that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object search select svg template
    video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert alert banner breadcrumb comment complementary consent contentinfo cookie dialog
    footer masthead menu modal nav newsletter notice pager pagination popup promo related replies
    search share sharing sidebar signup social sponsor subscribe toolbar widget""".split()
)
# All but the shortest keywords also match as a prefix of a longer word.
BOILERPLATE_STEMS = tuple(word for word in BOILERPLATE_WORDS if len(word) > 2)
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
BYLINE_TAGS = frozenset({"cite", "time"})
POST_TAGS = frozenset({"article", "div", "li", "section"})

NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Matches the words in an attribute value such as `ad-slot` or `adSlot`.
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_PATTERN = re.compile(
    r"""\A(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b|display\s*:\s*none|visibility\s*:\s*hidden""",
    re.IGNORECASE,
)
# A container with multiple links and at least this ratio of link text is treated as a menu.
MENU_LINK_RATIO = 0.8
# Forms get a low score because some sites wrap the whole page in one.
FORM_BOILERPLATE_SCORE = 0.25
# Maximum length of text that is treated as a label in a comment thread.
LABEL_CHARS = 60
# Lower bound for the density's log base, which would otherwise be 1 on a page without links.
MIN_LOG_BASE = 2.0


@dataclass(slots=True, eq=False)
class Node:
    """Counts and densities for an element's subtree. `children` includes only nodes with text."""

    element: Element
    parent: Node | None
    in_story: bool
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    blocks: int = 0
    # `own_start` is the index of the piece where the element's direct text starts. `opener` is the
    # tag around the subtree's leading text, if that is a heading, link or byline tag.
    own_start: int | None = None
    opener: str = ""
    has_title: bool = False
    is_thread: bool = False
    is_dropped: bool = False
    # Boilerplate score from 0 to 1, based on the element's attributes or structure.
    doubt: float = 0.0
    density: float = 0.0
    # Summed over the element's direct text and its children with a boilerplate score of zero.
    density_sum: float = 0.0


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log penalty for links given the page's link ratio."""
    if chars == 0:
        return 0.0
    tags = max(tags, 1)
    non_link_chars = max(chars - link_chars, 1)
    log_base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return chars / tags * math.log(inverse_link_ratio, max(log_base, MIN_LOG_BASE))


def measure(page: Page) -> list[Node]:
    """Return a scored node for each element, in document order.

    An element's direct text counts as an additional child.
    """
    nodes: list[Node] = []
    for element in page.elements:
        parent = nodes[element.parent] if nodes else None
        in_main_content = element.tag in MAIN_CONTENT_TAGS or bool(
            parent and parent.in_story
        )
        nodes.append(Node(element, parent, in_main_content))
    for position, piece in enumerate(page.pieces):
        if piece and (n_chars := len(piece[1].strip())):
            node = nodes[piece[0]]
            node.own_start = node.own_start if node.chars else position
            node.chars += n_chars
            node.link_chars += n_chars * node.element.in_link
    page_link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    for node in reversed(nodes):
        _aggregate_subtree_stats(node, page_link_ratio)
        if node.parent:
            node.parent.tags += node.tags + 1
            if node.chars:
                _classify_node(node)
                node.parent.children += [] if node.is_dropped else [node]
    for node in nodes[1:]:
        node.is_dropped |= node.parent.is_dropped
    return nodes


def names(element: Element) -> dict[str, str]:
    """Return the element's class, id and role attributes, where present."""
    return {
        attribute.lower(): value.strip("\"'")
        for attribute, value in NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
    }


def _aggregate_subtree_stats(node: Node, page_link_ratio: float) -> None:
    tag = node.element.tag
    has_direct_text = node.chars > 0
    node.density_sum = composite_density(
        node.chars, 1, node.link_chars, 0, page_link_ratio
    )
    node.children.reverse()
    node.has_title, has_inline_text = tag in ("h1", "main"), has_direct_text
    for child in node.children:
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.links += child.links + (child.element.tag == "a" and child.element.in_link)
        node.blocks += child.blocks
        node.has_title |= child.has_title
        node.density_sum += 0 if child.doubt else child.density
        has_inline_text |= not child.blocks
    node.blocks += has_inline_text and tag in BLOCKS
    counts = node.chars, node.tags + has_direct_text, node.link_chars, node.links
    node.density = composite_density(*counts, page_link_ratio)
    if tag in HEADINGS or tag in BYLINE_TAGS or (tag == "a" and node.element.in_link):
        node.opener = tag
    elif node.children and not (
        has_direct_text and node.own_start < node.children[0].element.first
    ):
        node.opener = node.children[0].opener


def _classify_node(node: Node) -> None:
    tag = node.element.tag
    attributes = node.element.attributes
    is_mostly_links = node.links > 1 and node.link_chars >= MENU_LINK_RATIO * node.chars
    is_menu = tag in CONTAINERS and is_mostly_links
    is_boilerplate = tag in BOILERPLATE_TAGS or (tag == "header" and not node.in_story)
    name_score = (
        _score_boilerplate_names(node)
        if node.blocks and (attributes or tag == "form")
        else 0.0
    )
    node.is_thread = tag in CONTAINERS and _is_comment_thread(node)
    node.doubt = 1.0 if node.is_thread else name_score
    is_hidden = attributes and HIDDEN_PATTERN.search(attributes)
    node.is_dropped = bool(
        is_menu or is_boilerplate or is_hidden or (node.is_thread and name_score)
    )


def _score_boilerplate_names(node: Node) -> float:
    """Return the highest fraction of boilerplate keywords in a block's class, id or role.

    Heading-only blocks score zero. Section ids are often generated from the heading, so they count
    only if every word is a boilerplate keyword.
    """
    tag = node.element.tag
    starts_with_heading = node.opener in HEADINGS
    if starts_with_heading and node.blocks == 1 and tag != "form":
        return 0.0
    score = FORM_BOILERPLATE_SCORE * (tag == "form")
    stems = BOILERPLATE_STEMS if node.in_story else (*BOILERPLATE_STEMS, "header")
    for attribute, value in names(node.element).items():
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(value)]
        n_matches = sum(
            word in BOILERPLATE_WORDS or word.startswith(stems) for word in words
        )
        may_be_anchor = attribute == "id" and (starts_with_heading or tag == "section")
        if n_matches and (n_matches == len(words) or not may_be_anchor):
            score = max(score, n_matches / len(words))
    return score


def _is_comment_thread(node: Node) -> bool:
    """Return whether a container has multiple posts with bylines, plus only labels and forms."""
    if (
        node.has_title
        or node.element.tag in MAIN_CONTENT_TAGS
        or node.own_start is not None
    ):
        return False
    n_posts = 0
    for child in node.children:
        if child.is_thread or _has_byline(child):
            n_posts += 1 + child.is_thread
        elif child.chars > LABEL_CHARS and child.element.tag != "form":
            return False
    return n_posts > 1


def _has_byline(node: Node) -> bool:
    """Return whether a block has a link or date at its start or in a separate label.

    Blocks that start with a heading are excluded.
    """
    tag = node.element.tag
    if tag not in POST_TAGS or node.opener in HEADINGS or node.link_chars == node.chars:
        return False
    if node.own_start is not None:
        return bool(node.opener) and tag != "li"
    labels = (child for child in node.children if child.chars <= LABEL_CHARS)
    return len(node.children) > 1 and any(
        label.opener not in ("", *HEADINGS) for label in labels
    )
