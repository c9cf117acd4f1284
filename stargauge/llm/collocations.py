"""Collocation mining based on exact n-gram counts over the whole corpus.

Each batch of texts is dictionary-encoded into a block: its distinct words (the keys), their counts
and a `sequence` of key indices. Key counts are aggregated across blocks and the frequent keys are
ranked (see `frequent_keys`). Each block then counts its pairs of adjacent ranks (see `pair_tiles`),
producing a block of bigrams. The process repeats level by level, as in Apriori: two adjacent
n-grams form an (n + 1)-gram, which can only be frequent if both of them are.

The vocabulary and phrase set grow with the corpus, so no task loads them in full. A block receives
only the ranks of its own keys. Words are compared by their bytes, not by a hash.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm import varints
from stargauge.llm.arrays import (
    as_binary,
    build_binary_array,
    build_list_array,
    flatten_bytes,
    lengths_to_offsets,
    build_struct_array,
)
from stargauge.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    with_arrow_columns,
    map_batches,
    to_valid_utf8,
)
from stargauge.llm.frequent_keys import (
    KEYS_SCHEMA,
    KeyCounts,
    pack_keys,
    iter_single_row_batches,
    count_keys,
)
from stargauge.llm.pair_tiles import count_pairs
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.ordering import number_in_groups
from stargauge.session import use_default_settings
from stargauge.sources.scratch import (
    materialize,
    materialize_observing,
    release,
    workspace,
)

UNKNOWN_LANGUAGE = "und"
# Phrases never span a segment delimiter. Word delimiters only separate words.
SEGMENT_DELIMITERS = rb"[.,;:!?\x0A-\x0D]"
WORD_DELIMITERS = rb"[\x20\x09]"
# Scores are Dice coefficients in millionths.
SCORE_SCALE = 2_000_000

# Key indices in a sequence are 1-based. This sentinel separates keys that are not adjacent.
GAP_MARKER = 0
PAIR_BLOCK_SCHEMA = f"{KEYS_SCHEMA}, sequence binary"
WORD_BLOCK_SCHEMA = (
    f"{PAIR_BLOCK_SCHEMA}, languages array<struct<lang: string, n: long>>"
)
# Each block is a multi-megabyte row, so Parquet must not buffer thousands of rows at a time.
WIDE_ROW_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for phrase mining.

    A phrase has 2 to `max_words` words and occurs at least `min_count` times. It is dropped as a
    fragment if a longer phrase accounts for at least `fragment_percent` of its occurrences.
    """

    min_count: int = 30
    max_words: int = 4
    fragment_percent: int = 80

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError("a phrase needs an occurrence and room for two words")


def mine_phrases(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the non-fragment phrases per `lang`, with that language's word count in `n_words`.

    `n_phrase` counts the occurrences of `phrase`, including overlapping ones. `cut` is its
    lowest-scoring split point, the earliest on ties. `score` is 2,000,000 times `n_phrase` divided
    by the summed counts of the two parts, `n_head` plus `n_tail`, rounded down.

    Texts are processed in full with A-Z lowercased, and rows are not deduplicated. Null text is
    treated as empty and a null language as 'und'. Empty input yields no phrases. Other columns are
    ignored.
    """
    language = F.coalesce(to_valid_utf8(language_column), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        language.alias("lang"), to_valid_utf8(text_column).alias("text")
    )
    with use_default_settings(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF
    ), workspace() as keep:
        with use_default_settings(docs.sparkSession, WIDE_ROW_OPTIONS):
            language_totals, levels = _count_levels(texts, rules)
        phrases = _drop_fragments(_decode_phrases(levels), rules.fragment_percent)
        return keep(materialize(attach(score_weakest_splits(phrases), language_totals)))


def select_top_phrases(phrases: DataFrame, per_language: int) -> DataFrame:
    """Return the top `per_language` phrases for each language, with a 1-based `rank`.

    Phrases are ordered by descending score, then descending frequency, then ascending byte order.
    """
    sort_order = [F.desc("score"), F.desc("n_phrase"), F.col("phrase")]
    top_phrases = number_in_groups(phrases, "lang", sort_order).where(
        F.col("position") < per_language
    )
    return top_phrases.select((F.col("position") + 1).alias("rank"), *phrases.columns)


def score_weakest_splits(phrases: DataFrame) -> DataFrame:
    """Score each phrase by the lowest Dice coefficient among its split points.

    `n` is the phrase count, `heads[k]` the count of the prefix ending at word k, and `tails[k]` the
    count of the suffix starting at word k. Decimals keep products beyond 64 bits exact.
    """
    weakest_split_expr = f"""array_min(transform(sequence(1, size(heads) - 1), cut -> struct(
        ({SCORE_SCALE} * CAST(n AS DECIMAL(19)))
            div (CAST(heads[cut - 1] AS DECIMAL(19)) + tails[cut]) AS score,
        cut AS cut, heads[cut - 1] AS n_head, tails[cut] AS n_tail))) AS weakest"""
    scored = phrases.selectExpr("lang", "phrase", "n AS n_phrase", weakest_split_expr)
    return scored.select("lang", "phrase", "n_phrase", "weakest.*")


def _count_levels(
    texts: DataFrame, rules: PhraseRules
) -> tuple[Lookup, list[DataFrame]]:
    """Return word counts per language and the frequent keys per n-gram length, unigrams first."""
    blocks, key_counts = _count_block_keys(
        map_batches(texts, _build_word_blocks, WORD_BLOCK_SCHEMA), rules.min_count
    )
    word_counts = (
        blocks.select(F.inline("languages"))
        .groupBy("lang")
        .agg(F.sum("n").alias("n_words"))
    )
    language_totals = Lookup.materialize(word_counts, "lang")
    levels = [key_counts.frequent]
    while len(levels) < rules.max_words:
        ranked_blocks = blocks.select("block", "sequence").join(
            key_counts.answers.hint("merge"), "block"
        )
        blocks, key_counts = _count_block_keys(
            map_batches(ranked_blocks, _build_pair_blocks, PAIR_BLOCK_SCHEMA),
            rules.min_count,
            blocks,
        )
        levels.append(key_counts.frequent)
    return language_totals, levels


def _count_block_keys(
    blocks: DataFrame, min_count: int, *upstream_dfs: DataFrame
) -> tuple[DataFrame, KeyCounts]:
    """Materialize the blocks with unique ids, release `upstream_dfs` and aggregate key counts."""
    materialized, size_metrics = materialize_observing(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        n_keys="nvl(sum(n_keys), 0)",
        n_bytes="nvl(sum(length(keys)), 0)",
    )
    release(*upstream_dfs)
    return materialized, count_keys(materialized, min_count=min_count, **size_metrics)


def _build_word_blocks(batches: Batches) -> Batches:
    """Yield one block per batch of texts. Each key is a word and a language, joined by a space."""
    space = pa.scalar(b" ", pa.large_binary())
    for batch in batches:
        words, word_counts, segment_ids = _split_words(batch["text"])
        encoded_words = words.dictionary_encode()
        encoded_langs = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            encoded_langs.indices.to_numpy().astype(np.int64), word_counts
        )
        key_indices, unique_codes = pd.factorize(
            lang_ids * len(words) + encoded_words.indices.to_numpy()
        )
        if len(unique_codes):
            key_words = encoded_words.dictionary.take(unique_codes % len(words))
            key_langs = as_binary(encoded_langs.dictionary).take(
                unique_codes // len(words)
            )
            keys = pc.binary_join_element_wise(key_words, key_langs, space)
            block = _build_block(
                keys, np.bincount(key_indices), key_indices, np.diff(segment_ids) > 0
            )
            n_words = np.bincount(lang_ids, minlength=len(encoded_langs.dictionary))
            language_totals = build_struct_array(
                lang=encoded_langs.dictionary, n=n_words
            )
            yield block.append_column(
                "languages",
                build_list_array(language_totals, [0, len(language_totals)]),
            )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the words, the word count per text and each word's segment id."""
    translation_table = re.sub(
        SEGMENT_DELIMITERS,
        b".",
        re.sub(WORD_DELIMITERS, b" ", bytes(range(256)).lower()),
    )
    raw, offsets = flatten_bytes(texts)
    terminated = np.insert(raw, offsets[1:], ord("."))
    normalized = np.frombuffer(
        terminated.tobytes().translate(translation_table), np.uint8
    )
    is_break = normalized == ord(".")
    in_word = ~is_break & (normalized != ord(" "))
    starts, ends = np.flatnonzero(in_word != np.roll(in_word, 1)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    words = build_binary_array(normalized[in_word], lengths_to_offsets(ends - starts))
    return words, word_counts, np.searchsorted(np.flatnonzero(is_break), starts)


def _build_pair_blocks(batches: Batches) -> Batches:
    """Yield the next level's blocks. Each key encodes the ranks of two adjacent frequent keys."""
    for block in iter_single_row_batches(batches):
        sequence = varints.decode(block["sequence"])
        frequent_keys = block["found"].flatten()
        # Remap to dense block-local ranks, which preserves their order and keeps the tiles full.
        global_ranks, local_ranks = np.unique(
            varints.decode(frequent_keys.field("ranks")), return_inverse=True
        )
        rank_by_key = np.full(sequence.max() + 1, -1)
        rank_by_key[varints.decode(frequent_keys.field("places")) + 1] = local_ranks
        rank_sequence = rank_by_key.take(sequence)
        starts = np.flatnonzero((rank_sequence[:-1] >= 0) & (rank_sequence[1:] >= 0))
        if len(starts):
            pairs = count_pairs(
                rank_sequence.take(starts), rank_sequence.take(starts + 1)
            )
            pair_ranks = global_ranks.take(
                np.column_stack([pairs.left, pairs.right])
            ).ravel()
            keys = varints.encode(pair_ranks, np.arange(0, len(pair_ranks) + 1, 2))
            yield _build_block(keys, pairs.counts, pairs.which, np.diff(starts) > 1)


def _build_block(
    keys: pa.Array,
    counts: np.ndarray,
    key_indices: np.ndarray,
    has_gap_after: np.ndarray,
) -> pa.RecordBatch:
    sequence = np.insert(key_indices + 1, np.flatnonzero(has_gap_after) + 1, GAP_MARKER)
    packed = {"sequence": varints.encode(sequence, np.array([0, len(sequence)]))}
    return pa.record_batch(pack_keys(keys, counts, np.array([0, len(keys)])) | packed)


def _split_pair_keys(keys: pa.Array) -> pa.StructArray:
    prefix, suffix = varints.decode(keys).reshape(-1, 2).T
    return build_struct_array(prefix=prefix, suffix=suffix)


def _decode_phrases(levels: list[DataFrame]) -> list[DataFrame]:
    """Decode each level above the unigrams into phrase text with prefix and suffix counts."""

    def build_lookup(join_key: str, *columns: str) -> Lookup:
        lookup_df = previous_level.frame.select(F.col("rank").alias(join_key), *columns)
        return Lookup(lookup_df, join_key, previous_level.n_bytes, has_null_key=False)

    words = levels[0].withColumn("parts", F.split(F.col("key").cast("string"), " ", 2))
    text_exprs = "parts[1] AS lang", "parts[0] AS phrase", "parts[0] AS last_word"
    count_exprs = "array(n) AS heads", "array(n) AS tails"
    previous_level = Lookup.measure(
        words.selectExpr("rank", *text_exprs, *count_exprs), "rank"
    )
    extended_columns = {
        "phrase": F.concat_ws(" ", "phrase", "last_word"),
        "heads": F.array_append("heads", F.col("n")),
        "tails": F.array_prepend("tails", F.col("n")),
    }
    decoded_levels = []
    for level in levels[1:]:
        lookups = build_lookup("prefix", "lang", "phrase", "heads"), build_lookup(
            "suffix", "last_word", "tails"
        )
        pairs = materialize(
            with_arrow_columns(
                level, F.col("key"), _split_pair_keys, "prefix long, suffix long"
            )
        )
        phrases = attach(pairs.drop("key"), *lookups).withColumns(extended_columns)
        previous_level = Lookup.materialize(phrases, "rank")
        decoded_levels.append(previous_level.frame)
    return decoded_levels


def _drop_fragments(levels: list[DataFrame], fragment_percent: int) -> DataFrame:
    """Union all levels, dropping phrases that are fragments of a longer phrase.

    Checking the next level is enough: the most frequent phrase containing a given phrase is only
    one word longer.
    """
    is_standalone = f"n_around IS NULL OR 100BD * n_around < {fragment_percent}BD * n"
    filtered_levels = [levels[-1]]
    for shorter, longer in pairwise(levels):
        subphrases = longer.select(
            F.explode(F.array("prefix", "suffix")).alias("rank"), "n"
        )
        extension_counts = subphrases.groupBy("rank").agg(F.max("n").alias("n_around"))
        filtered_levels.append(
            shorter.join(extension_counts, "rank", "left")
            .where(is_standalone)
            .drop("n_around")
        )
    return reduce(DataFrame.unionByName, filtered_levels)
