"""Line-level and document-level quality filters, using only built-in Spark functions.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are
removed. A document is rejected if that removes too much of its text, or if it is too short or too
repetitive. Everything is computed per row, so there is no shuffle and no skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.frames import to_valid_utf8, expand_struct
from stargauge.llm.words import WHITE_SPACE

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Terminal punctuation in Latin, Arabic, Devanagari or CJK scripts, then any closing quotes.
SENTENCE_END_PATTERN = rf"""[.!?:;…؟।。！？][)\]"'”’»」{WHITE_SPACE}]*$"""
NOISE_PATTERN = r"[!?#*$%&]"
MENU_SEPARATOR_PATTERN = r" [|>»›•·] "
# Common phrases in legal notices, cookie banners and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "subscribe to our",
)
REPEAT_WINDOW = 5
POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules."""

    # A line is noise if it has at least this many `NOISE_PATTERN` matches and they exceed this
    # fraction of its length.
    min_noise_marks: int = 4
    max_noise_share: float = 0.1
    # A line is a menu if it has at least this many separators and its entries average at most this
    # many characters.
    min_separators: int = 2
    max_entry_chars: int = 40
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    max_boilerplate_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def line_fails(self, line: Column) -> Column:
        """Check whether a non-blank line violates a punctuation, navigation or boilerplate rule."""
        return _let(F.length(line), lambda n_chars: self._breaks_a_rule(line, n_chars))

    def _breaks_a_rule(self, line: Column, n_chars: Column) -> Column:
        is_unterminated = ~line.rlike(SENTENCE_END_PATTERN)
        max_noise_chars = F.greatest(
            F.lit(self.min_noise_marks - 1), self.max_noise_share * n_chars
        )
        is_noisy = F.regexp_count(line, F.lit(NOISE_PATTERN)) > max_noise_chars
        separator_threshold = F.greatest(
            F.lit(self.min_separators), n_chars / self.max_entry_chars
        )
        is_menu = (
            F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) >= separator_threshold
        )
        phrases = F.array(*map(F.lit, self.boilerplate))
        has_boilerplate = _let(
            F.lower(line),
            lambda lowercased: F.exists(phrases, lambda p: F.contains(lowercased, p)),
        )
        return (
            is_unterminated
            | is_noisy
            | is_menu
            | ((n_chars <= self.max_boilerplate_chars) & has_boilerplate)
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, pass/fail flags and the cleaned text.

    - `n_words`, `word_chars`, `n_symbols`: words, code points in them, and `SYMBOL_PATTERN` matches.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by 5-grams that occur more than once.
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: not `base_failed`, and the `lost_share` of characters is at or below the threshold.
    - `clean_text`: the passing and blank lines, in their original order.

    Null text is treated as empty and rejected. No rows are dropped, and empty input gives empty
    output. Existing columns with these names are overwritten.

    Each line is treated as a paragraph. Hard-wrapped prose has lines that end mid-sentence and may
    be rejected once they are removed, so unwrap such text first.
    """
    text = F.coalesce(to_valid_utf8(text_column), F.lit(""))
    metrics_struct = _let(
        text,
        lambda text: _let(
            _split_and_clean_text(text, rules),
            lambda parts: _compute_metrics(text, parts),
        ),
    )
    return expand_struct(
        docs, _let(metrics_struct, lambda metrics: _evaluate_rules(metrics, rules))
    )


def _split_and_clean_text(text: Column, rules: QualityRules) -> Column:
    lines = F.split(text, "\n")
    valid_lines = F.filter(
        lines, lambda line: ~(_has_word(line) & rules.line_fails(line))
    )
    return F.struct(
        F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "").alias("words"),
        F.filter(lines, _has_word).alias("lines"),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )


def _compute_metrics(text: Column, parts: Column) -> Column:
    counts = {
        "n_words": F.size(parts.words),
        "word_chars": F.length(F.array_join(parts.words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
        "n_repeat_words": _count_repeated_words(parts.words),
    }
    lost_share = F.coalesce(
        1 - F.try_divide(F.length(parts.clean_text), F.length(text)), F.lit(0.0)
    )
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        lost_share.alias("lost_share"),
        parts.clean_text.alias("clean_text"),
    )


def _evaluate_rules(metrics: Column, rules: QualityRules) -> Column:
    def select_metrics(*names: str) -> list[Column]:
        return [metrics[name].alias(name) for name in names]

    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | is_repetitive
    return F.struct(
        *select_metrics(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (metrics.lost_share <= rules.max_lost_share)).alias("kept"),
        *select_metrics("lost_share", "clean_text"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Candidates are found by hash, then compared exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), POSITION_BITS) + start

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = _find_duplicate_entries(
        F.transform(starts, pack_hash_and_start),
        lambda e: F.shiftright(e, POSITION_BITS),
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda entry: entry.words
    )
    covered_positions = F.transform(
        duplicates, lambda e: F.sequence(e.start, e.start + (REPEAT_WINDOW - 1))
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with duplicate keys. Sorting the entries must make equal keys adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, has_adjacent_duplicate)

    return _let(F.sort_array(entries), select_duplicates)


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In a lambda, Spark would recompute each use."""
    return F.transform(F.array(value), body)[0]
