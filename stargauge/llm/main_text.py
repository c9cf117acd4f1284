"""Extract the main text of web pages using text density (see `density`).

An article is a sequence of dense sibling nodes, so its container is the element with the highest
sum of child densities (the peak node). The minimum density on the path from that node to the body
is the threshold applied to additional article parts and to wrapper elements within the article.

A block's boilerplate score (`doubt`) makes it less likely to be selected as the peak and raises the
density required to keep it within the article. The score never removes a block that is denser than
the surrounding article, a heading, or inline text within a sentence.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from stargauge.llm.arrays import build_struct_array
from stargauge.llm.density import Node, measure, names
from stargauge.llm.frames import with_arrow_columns, to_valid_utf8
from stargauge.llm.html_tree import CONTAINERS, HEADINGS, PARAGRAPHS, parse_page

# Generic containers. Lists, tables, quotes and figures are excluded because they may be sparse.
WRAPPER_TAGS = frozenset({"center", "div", "section"})
# Density sum multiplier for being inside `<article>` or `<main>`, and for following the `<h1>`.
MAIN_CONTENT_BONUS = 3.0
# Density sum divisor at the maximum boilerplate score.
BOILERPLATE_PENALTY = 100.0
# Minimum fraction of the article's density sum needed to include a part with different markup.
MIN_PART_RATIO = 0.5


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a `text` column with each page's article, one block per line, whitespace normalized.

    Pages are never truncated. Null, empty and boilerplate-only pages produce an empty string, and
    density ties go to the first part. All rows are preserved, including duplicates, and empty input
    produces empty output. An existing `text` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> pa.StructArray:
        texts = [extract_page_text(html or "") for html in html_batch.to_pylist()]
        return build_struct_array(text=pa.array(texts, pa.string()))

    return with_arrow_columns(
        pages, to_valid_utf8(html_column), extract_batch, "text string"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    nodes = measure(page)
    if not nodes[0].chars:
        return ""
    article = _Article([node for node in nodes if node.chars and not node.is_dropped])
    start, end = article.span()
    article.drop_sparse_boxes()
    blocks = (
        "".join(
            text for node_id, text in pieces if not nodes[node_id].is_dropped
        ).split()
        for is_text, pieces in groupby(page.pieces[start:end], bool)
        if is_text
    )
    return "\n".join(" ".join(words) for words in blocks if words)


class _Article:
    """Article extraction state: the peak node, its path to the body and the density threshold."""

    def __init__(self, visible: list[Node]):
        self.visible = _drop_leading_notices(visible)
        self.title = next(
            (node for node in self.visible if node.element.tag == "h1"), None
        )
        self.peak = self._find_peak()
        self.path = [self.peak]
        while self.path[-1].parent:
            self.path.append(self.path[-1].parent)
        self.threshold = min(node.density for node in self.path)
        # Maximum density sum in each subtree, penalized by the descendants' boilerplate scores.
        self.best_sums: dict[Node | None, float] = defaultdict(float)
        for node in reversed(self.visible):
            self.best_sums[node] = max(self.best_sums[node], node.density_sum)
            self.best_sums[node.parent] = max(
                self.best_sums[node.parent], self._weight(node)
            )

    def span(self) -> tuple[int, int]:
        """Return the range of page pieces from the article's first part to its last."""
        core = next(
            (node for node in self.path if node.element.tag == "article"), self.peak
        )
        core_path = self.path[self.path.index(core) :]
        parts = [core] + [
            node
            for child, parent in zip(core_path, core_path[1:])
            for node in parent.children
            if node is not child
            and not node.is_dropped
            and node.density >= self.threshold
            if self._continues(node, child, core)
        ]
        if self.title and self.title.in_story and self.title.parent in core_path:
            parts.append(self.title)
        start = min(part.element.first for part in parts)
        return self._headline_start(core, start), max(
            part.element.last for part in parts
        )

    def drop_sparse_boxes(self) -> None:
        """Drop nodes that fail the density check, unless a passing sibling has the same markup."""
        path_nodes = set(self.path)
        layout_nodes = set(self.path)
        for parent in self.visible:
            parent.is_dropped |= bool(parent.parent and parent.parent.is_dropped)
            if parent.element.tag in WRAPPER_TAGS and parent.parent in layout_nodes:
                layout_nodes.add(parent)
            candidates, text_end = [], 0
            for node in parent.children:
                is_candidate = node.doubt or (
                    node.element.tag in WRAPPER_TAGS and parent in layout_nodes
                )
                candidates += [node] if is_candidate else []
                text_end = (
                    text_end
                    if is_candidate and node not in path_nodes
                    else node.element.last
                )
            failed = {
                node
                for node in candidates
                if node not in path_nodes
                and not self._holds_up(node, node.element.first >= text_end)
            }
            valid_signatures = (
                {_get_node_signature(node) for node in candidates if node not in failed}
                if failed
                else ()
            )
            for node in failed:
                node.is_dropped |= (
                    node.is_thread or _get_node_signature(node) not in valid_signatures
                )

    def _find_peak(self) -> Node:
        after_title = self._after_title()
        boilerplate_scores = {None: 0.0}
        for node in self.visible:
            boilerplate_scores[node] = max(node.doubt, boilerplate_scores[node.parent])

        def score(node: Node) -> float:
            bonus = MAIN_CONTENT_BONUS ** (node.in_story + (node in after_title))
            return (
                node.density_sum
                * bonus
                / BOILERPLATE_PENALTY ** boilerplate_scores[node]
            )

        return max(
            (node for node in self.visible if node.element.tag in CONTAINERS), key=score
        )

    def _after_title(self) -> set[Node]:
        """Return the nodes enclosing the first text after the title, up to the common ancestor."""
        if self.title is None:
            return set()
        following = [
            node
            for node in self.visible
            if node.element.first >= self.title.element.last
        ]
        chain = [following[0].parent if following else self.title.parent]
        for node in following:
            if node.parent is chain[-1]:
                chain.append(node)
        return set(chain)

    def _weight(self, node: Node) -> float:
        return self.best_sums[node] / BOILERPLATE_PENALTY**node.doubt

    def _continues(self, node: Node, sibling: Node, core: Node) -> bool:
        """Check whether a dense node belongs to the article whose `core` is within `sibling`."""
        element = node.element
        sibling_element = sibling.element
        is_significant = self._weight(node) >= MIN_PART_RATIO * self.peak.density_sum
        if core.element.tag == "article" or (core.in_story and not node.in_story):
            return element.tag == "article" and is_significant
        same_signature = _get_node_signature(node) == _get_node_signature(sibling)
        same_markup = same_signature and (
            element.tag == "section" or "class" in names(element)
        )
        is_paragraph = sibling is core and element.tag in PARAGRAPHS
        # If the sibling contains both title and core, treat all but plain body text as comments.
        is_body = (
            sibling is core
            and element.first >= sibling_element.last
            and node.tags
            and not node.links
        )
        return (
            same_markup
            or is_paragraph
            or (is_significant and bool(is_body or not sibling.has_title))
        )

    def _headline_start(self, core: Node, start: int) -> int:
        """Extend `start` to include a directly preceding heading if the article has no title."""
        preceding = [node for node in self.visible if node.element.last <= start]
        boilerplate = set()
        for node in preceding:
            if (node.doubt and not node.has_title) or node.parent in boilerplate:
                boilerplate.add(node)
        candidates = (node for node in preceding if node not in boilerplate)
        nearest = max(candidates, key=lambda node: node.element.last, default=None)
        is_headline = nearest and (nearest.element.tag in HEADINGS or nearest.has_title)
        return nearest.element.first if is_headline and not core.has_title else start

    def _holds_up(self, node: Node, is_trailing: bool) -> bool:
        """Check whether a wrapper or suspected boilerplate block is dense enough to keep.

        The check is stricter for nodes that follow the article text.
        """
        density_ratio = self.best_sums[node] / max(self.peak.density_sum, 1)
        if node.has_title and node.doubt < 1:
            return True
        if node.doubt:
            min_ratio = max(node.doubt, MIN_PART_RATIO) if node.blocks > 1 else 1
            return not node.is_thread and density_ratio >= min_ratio
        is_section = node.opener in HEADINGS
        if _is_wrapper(node) or (is_section and not is_trailing):
            return True
        threshold, is_standalone = self.threshold, not is_section and "id" in names(
            node.element
        )
        if is_trailing and is_standalone and density_ratio < MIN_PART_RATIO:
            threshold = max(threshold, MIN_PART_RATIO * self.peak.density)
        # Links and emphasis lower a paragraph's density, but not its density sum.
        paragraphs = (
            child
            for child in node.children
            if child.element.tag == "p" and not child.opener
        )
        may_be_prose = is_section or not node.opener
        return node.density >= threshold or (
            may_be_prose and any(p.density_sum >= threshold for p in paragraphs)
        )


def _drop_leading_notices(visible: list[Node]) -> list[Node]:
    """Drop single blocks with only boilerplate names that precede any heading or main content."""
    content_started = False
    for node in visible[1:]:
        content_started |= node.in_story or node.element.tag in HEADINGS
        is_notice = node.doubt == 1 and node.blocks == 1 and not content_started
        node.is_dropped = is_notice or node.parent.is_dropped
    return [node for node in visible if not node.is_dropped]


def _is_wrapper(node: Node) -> bool:
    """Check if a node only wraps one container, or lists, tables, quotes, figures, code, headings."""
    tags = [child.element.tag for child in node.children if child.blocks]
    has_only_blocks = node.own_start is None and len(tags) == len(node.children)
    return (
        has_only_blocks
        and "p" not in tags
        and (len(tags) == 1 or WRAPPER_TAGS.isdisjoint(tags))
    )


def _get_node_signature(node: Node) -> tuple[str, str]:
    """Return the markup signature used to match article parts. Section ids vary and are ignored."""
    tag = node.element.tag
    attributes = node.element.attributes
    return tag, names(node.element).get("class", "" if tag == "section" else attributes)
