"""Naive Python reference implementations used to verify the text operators."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from xxhash import xxh64_intdigest

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None, pattern: str = NON_WHITESPACE_PATTERN) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def ngrams(items: Sequence, size: int) -> list[tuple]:
    """Return all n-grams of length `size`."""
    return list(zip(*(items[start:] for start in range(size))))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text."""
    tokens = words(text)
    shingles = ngrams(tokens, min(shingle_size, len(tokens)))
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "1" if 2 * column.count("1") > len(bits) else "0" for column in zip(*bits)
    )
    return int("0" + "".join(majority_bits), 2)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def close_pairs(fingerprints: Iterable[int], max_distance: int) -> set[tuple[int, int]]:
    """Return 64-bit fingerprint pairs within Hamming distance `max_distance`, smaller first."""
    distinct = sorted(set(fingerprints))
    pairs = ((a, b) for index, a in enumerate(distinct) for b in distinct[index + 1 :])
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def find_overlap(
    text: str | None,
    items: Iterable[tuple],
    window_size: int = 10,
    shingle_size: int = 3,
    threshold: float = 1.0,
) -> tuple[int, set[int], list]:
    """Return the word count, the word positions overlapping `items`, and the matched item IDs."""
    tokens = words(text, ALPHANUMERIC_WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    index = defaultdict(list)
    for n_words in range(1, shingle_size + 1):
        for pos, shingle in enumerate(ngrams(tokens, n_words)):
            index[shingle].append(pos)
    for item_id, item_text in items:
        item_words = words(item_text, ALPHANUMERIC_WORD_PATTERN)
        for window in ngrams(item_words, min(window_size, len(item_words))):
            shingles = ngrams(window, min(shingle_size, len(window)))
            starts = Counter(
                pos - offset for offset, s in enumerate(shingles) for pos in index[s]
            )
            for start, n in starts.items():
                if n >= threshold * len(shingles) and 0 <= start <= len(tokens) - len(
                    window
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(tokens), matched_positions, sorted(matched_ids - {None})


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams.

    The last element of the result is True if the text fails the base quality rules.
    """
    tokens = re.findall(NON_WHITESPACE_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(NON_WHITESPACE_PATTERN, line)
    ]
    windows = ngrams(tokens, 5)
    freq = Counter(windows)
    repeated = {
        pos + i
        for pos, window in enumerate(windows)
        if freq[window] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)


def line_fails(line: str, boilerplate: Iterable[str]) -> bool:
    """Return whether a non-blank line lacks end punctuation or is noise, a menu or boilerplate."""
    has_end_punctuation = line.rstrip(")]\"'”’»」 \t\n\x0b\x0c\r").endswith(
        tuple(".!?:;…؟।。！？")
    )
    n_symbols, n_separators = sum(map(line.count, "!?#*$%&")), len(
        re.findall(" [|>»›•·] ", line)
    )
    return (
        not has_end_punctuation
        or (n_symbols >= 4 and n_symbols > 0.1 * len(line))
        or (n_separators >= 2 and 40 * n_separators >= len(line))
        or (len(line) <= 200 and any(phrase in line.lower() for phrase in boilerplate))
    )


def apply_quality_filter(
    text: str | None, boilerplate: Iterable[str]
) -> tuple[bool, str]:
    """Return whether a text passes the quality filter, and the text with failing lines removed."""
    lines = (text or "").split("\n")
    valid_lines = (
        line for line in lines if not (words(line) and line_fails(line, boilerplate))
    )
    clean_text = "\n".join(valid_lines)
    return (
        not compute_quality_metrics(text)[-1] and 2 * len(clean_text) >= len(text),
        clean_text,
    )


def rank(
    node: int, parents: Mapping[int, list[int]], path: tuple = ()
) -> tuple[int, int] | None:
    """Return the largest ID among a node and its ancestors, and the longest path length from it.

    Return None if the node is in or downstream of a cycle.
    """
    if node in path:
        return None
    parent_ranks = [
        rank(parent, parents, (*path, node)) for parent in parents.get(node, ())
    ]
    if None in parent_ranks:
        return None
    return max(
        [(node, 0), *((ancestor, depth + 1) for ancestor, depth in parent_ranks)]
    )


def chat(events: Iterable[tuple]) -> tuple[list[dict], list[str]]:
    """Build ordered messages and issues from `(turn, role, text, call_id, tool, depends_on)` events.

    Assumes that roles, texts, tools and arguments are valid.
    """

    def nulls_first(value: object) -> tuple:
        return (
            (1, *map(nulls_first, value))
            if type(value) is tuple
            else (value is not None, value)
        )

    def event_sort_key(event: tuple) -> tuple:
        turn, role, text, call_id, tool, depends_on = event
        role_order = {"tool_call": 1, "tool": 2}.get(role, 0)
        return nulls_first((turn, role_order, call_id, role, text, tool, depends_on))

    def find_events(role: str, call_id: str | None) -> list[int]:
        return [
            n for n, e in enumerate(log) if (e[1], e[3]) == (role, call_id) and call_id
        ]

    log = sorted(set(events), key=event_sort_key)
    issues = set()
    ranked_messages = []
    parents = {
        n: [
            parent
            for dep in event[5] or ()
            for parent in find_events("tool_call", dep)[:1]
        ]
        for n, event in enumerate(log)
    }
    for n, (turn, role, text, call_id, tool, depends_on) in enumerate(log):
        calls = find_events("tool_call", call_id)
        results = find_events("tool", call_id)
        node = calls[0] if role == "tool" and calls else n
        message = {"role": role, "content": text}
        checks = {
            "missing_turn": log[node][0] is None,
            "dependency_cycle": not rank(node, parents),
        }
        if role == "tool_call":
            call = {"id": call_id, "name": tool, "arguments": json.loads(text)}
            message = {"role": "assistant", "tool_calls": [call]}
            checks[f"repeated_call {call_id}"] = len(calls) > 1
            checks[f"missing_result {call_id}"] = not results
            for dep in depends_on or ():
                checks[f"unknown_dependency {call_id}: {dep}"] = not find_events(
                    "tool_call", dep
                )
        elif role == "tool":
            message |= {"tool_call_id": call_id, "name": log[node][4]}
            checks[f"repeated_result {call_id}"] = len(results) > 1
            checks[f"orphan_result {call_id}"] = not calls
        issues.update(issue for issue, failed in checks.items() if failed)
        ranked_messages.append(
            (rank(node, parents) or (node, 0), node, node != n, n, message)
        )
    return [entry[-1] for entry in sorted(ranked_messages)], sorted(issues)


class HtmlElement:
    """A DOM element with text and child elements, for pages of `div`, `p`, `a` and `b` tags."""

    def __init__(self, name: str, *content: HtmlElement | str):
        self.name, self.content = name, content
        self.children = [node for node in content if isinstance(node, HtmlElement)]
        self.own_chars = sum(
            len(node.strip()) for node in content if isinstance(node, str)
        )

    def __iter__(self) -> Iterator[HtmlElement]:
        yield self
        for child in self.children:
            yield from child

    def html(self) -> str:
        inner = "".join(
            node if isinstance(node, str) else node.html() for node in self.content
        )
        attribute = "href" if self.name == "a" else "data-n"
        return f'<{self.name} {attribute}="{id(self)}">{inner}</{self.name}>'

    def chars(self, name: str | None = None) -> int:
        return sum(tag.own_chars for tag in self if name in (None, tag.name))


def densest_text(body: HtmlElement) -> str:
    """Extract paragraphs from the subtree with the highest density sum and other content blocks."""

    def composite_density(chars: int, tags: int, link_chars: int, links: int) -> float:
        link_term = chars / max(chars - link_chars, 1) * link_chars
        base = math.log(link_term + body.chars("a") / body.chars() * chars + math.e)
        inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
        return chars and chars / tags * math.log(inverse_link_ratio) / math.log(
            max(base, 2)
        )

    def density(tag: HtmlElement) -> float:
        names = [node.name for node in tag][1:]
        n_tags = len(names) + bool(tag.own_chars)
        return composite_density(tag.chars(), n_tags, tag.chars("a"), names.count("a"))

    def density_sum(tag: HtmlElement) -> float:
        return composite_density(tag.own_chars, 1, 0, 0) + sum(
            map(density, tag.children)
        )

    def is_content(tag: HtmlElement, parent: HtmlElement) -> bool:
        max_sum = max(map(density_sum, tag))
        is_sibling = tag.name == "p" and densest in parent.children
        return density(tag) >= threshold and (
            is_sibling or 2 * max_sum >= density_sum(densest)
        )

    def find_paragraphs(tag: HtmlElement) -> list[HtmlElement]:
        if tag.name == "p":
            return [tag]
        paragraph_scores = (
            density_sum(child) for child in tag.children if child.name == "p"
        )
        if tag not in path and max([density(tag), *paragraph_scores]) < threshold:
            return []
        return [
            paragraph for child in tag.children for paragraph in find_paragraphs(child)
        ]

    densest = max((tag for tag in body if tag.name in ("body", "div")), key=density_sum)
    path = [tag for tag in body if densest in tag]
    threshold = min(map(density, path))
    blocks = [
        t
        for node in path[:-1]
        for t in node.children
        if t not in path and is_content(t, node)
    ]
    indices = [
        n
        for n, tag in enumerate(body)
        if any(tag in block for block in (densest, *blocks))
    ]
    span = list(body)[indices[0] : indices[-1] + 1]
    return "\n".join(
        re.sub("<.*?>", "", tag.html()) for tag in find_paragraphs(body) if tag in span
    )


def find_collocations(
    docs: Iterable[tuple],
    min_count: int = 30,
    max_words: int = 4,
    subsume_pct: int = 80,
) -> list[tuple]:
    """Rank the collocations in `(language, text)` documents by Dice score within each language.

    Each row is `(language, rank, phrase, count, left count, right count, total words, score)`.
    """
    counts, ranked = defaultdict(Counter), []
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    ngrams(words(segment), size)
                )
    for lang, freq in counts.items():
        n_words = sum(n for gram, n in freq.items() if len(gram) == 1)
        candidates = {
            gram for gram, n in freq.items() if len(gram) > 1 and n >= min_count
        }
        nested = (
            (p, g)
            for g in candidates
            for size in range(2, len(g))
            for p in ngrams(g, size)
        )
        subsumed = {
            part
            for part, gram in nested
            if 100 * freq[gram] >= subsume_pct * freq[part]
        }
        rows = []
        for gram in candidates - subsumed:
            splits = [
                (freq[gram[:pos]], freq[gram[pos:]]) for pos in range(1, len(gram))
            ]
            scores = [
                2_000_000 * freq[gram] // sum(split_counts) for split_counts in splits
            ]
            split_counts = splits[scores.index(min(scores))]
            rows.append(
                (" ".join(gram), freq[gram], *split_counts, n_words, min(scores))
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(rows, 1)]
    return ranked


def sha256(*texts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated texts."""
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*fields: object) -> str:
    """Compute the Merkle leaf hash of a row."""
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, proofs = build_merkle_tree([sha256(*group) for group in groups], fanout)
    leaves = (
        (group, i, proof)
        for group, proof in zip(groups, proofs)
        for i in range(len(group))
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, i, proof in leaves
    ]


def manifest(rows: Iterable[tuple], fanout: int = 16) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each `(id, source, leaf)` row with its source root and proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(row[n] is not None, row[n]) for n in (1, 0, 2)]
    ):
        rows_by_source[row[1]].append(row)
    trees = [
        build_merkle_tree([row[2] for row in group], fanout)
        for group in rows_by_source.values()
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (*row, subroot, proof + source_proof)
        for group, (subroot, proofs), source_proof in zip(
            rows_by_source.values(), trees, source_proofs
        )
        for row, proof in zip(group, proofs)
    ]


class KneserNey:
    """A dictionary-backed language model with interpolated modified Kneser-Ney smoothing."""

    START, END = "<s> ", "</s> "

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(gram for text in texts for gram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(gram[1:] for gram in self.counts[size + 1])
        self.tokens = Counter(gram[-1] for gram in self.counts[order].elements())
        self.discounts = {}
        self.totals = Counter()
        self.freed = Counter()
        for size, counts in self.counts.items():
            self.discounts[size] = self._discounts(Counter(counts.values()))
            for gram, count in counts.items():
                self.totals[gram[:-1]] += count
                self.freed[gram[:-1]] += self.discounts[size][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        """Return the n-grams of a text padded with start and end tokens."""
        return ngrams(
            [self.START] * (self.order - 1) + words(text) + [self.END], self.order
        )

    def probability(self, gram: tuple) -> float:
        """Return the conditional probability of the last token given the preceding context."""
        if not gram:
            return 1 / (len(self.tokens) + 1)
        backoff_prob = self.probability(gram[1:])
        total = self.totals[gram[:-1]]
        count = self.counts[len(gram)][gram]
        discounted = count - self.discounts[len(gram)][min(count, 3)]
        return (
            (discounted + self.freed[gram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return total and in-vocabulary token counts, then unigram and model log10 probability."""
        counts = [self.tokens[gram[-1]] for gram in self.grams(text)]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        unigram_logprob = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        model_logprob = math.fsum(
            math.log10(self.probability(gram)) for gram in self.grams(text)
        )
        return len(counts), sum(map(bool, counts)), unigram_logprob, model_logprob

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]
