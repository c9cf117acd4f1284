"""Detect benchmark contamination in a corpus with a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles with their offsets. It matches a document
span of the same length that contains enough of that set. With a window's shingles sorted by
ascending corpus frequency, any match must contain at least one of the first few, the prefix. Only
prefix shingles are therefore joined, and only the resulting candidates are verified word by word.

Windows are deduplicated across items before the search. Item ids are looked up afterwards, once for
all documents that match the same item sets.

Both the benchmark and the corpus can be of any size. Only a Bloom filter is sent to the tasks,
which lets them drop nearly all corpus shingles before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    build_list_array,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    sliding_windows,
)
from stargauge.llm.frames import (
    ROW_KEY,
    Batches,
    join_by_row_key,
    map_batches,
    row_key,
    to_valid_utf8,
)
from stargauge.llm.words import NOT_ALPHANUMERIC, TokenizedBatch
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.skew import salted_join
from stargauge.sources.scratch import materialize, materialize_observing, workspace

# The Bloom filter uses roughly this many bits per shingle, capped at 32 MiB in total.
FILTER_BITS_PER_SHINGLE = 2**12
MAX_FILTER_BITS = 2**28
# Maximum number of context words in one batch of probes.
PROBE_WORDS = 2**19


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark passage.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where at least a `containment` fraction of its shingles appear at the same offsets. A
    containment of 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment lies in (0, 1]"
            )


@dataclass(frozen=True)
class ShingleFilter:
    """A Bloom filter with a single hash function, over shingles of the given `widths`."""

    widths: tuple[int, ...]
    octets: np.ndarray

    @classmethod
    def build(
        cls, shingles: DataFrame, n_shingles: int, widths: list[int]
    ) -> ShingleFilter:
        """Build a filter from the `shingle` column, sized for about `n_shingles` hashes."""
        n_bits = min(
            MAX_FILTER_BITS, FILTER_BITS_PER_SHINGLE << n_shingles.bit_length()
        )
        nonzero_lanes = (
            shingles.selectExpr(f"shingle & {n_bits - 1} AS bit")
            .groupBy(F.expr("bit div 64 AS lane"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[nonzero_lanes["lane"].to_numpy()] = nonzero_lanes["bits"].to_numpy()
        return cls(tuple(widths), bitset.view(np.uint8))

    def search(
        self, words: TokenizedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the text indices, start positions and hashes of filter hits."""
        hashes = words.hashes()
        for width in self.widths:
            shingles = hash_rows(sliding_windows(hashes, width)).view(np.int64)
            filter_bytes = self.octets.take(shingles >> 3 & (len(self.octets) - 1))
            starts = np.flatnonzero(filter_bytes >> (shingles.astype(np.uint8) & 7) & 1)
            text_indices = np.searchsorted(words.first, starts, side="right") - 1
            in_bounds = starts + width <= words.first[text_indices + 1]
            yield text_indices[in_bounds], starts[in_bounds], shingles[
                starts[in_bounds]
            ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match full document texts against a benchmark with `item_id` and `text` columns.

    Return one row per row of `docs`, with its id, `n_words`, `n_hit` (number of matched words),
    `spans` (0-based word ranges from `start` to the exclusive `end`) and the sorted `item_ids`
    whose windows matched.

    Words are runs of digits, a-z and non-ASCII characters after lowercasing A-Z. Null text has no
    words. Duplicate rows are preserved, and ids may be null. Item ids are deduplicated; an item
    with a null id still matches words but is not listed. Other columns are ignored. Empty input
    yields no rows, and an empty benchmark yields no matches.
    """
    with workspace() as keep:
        windows = materialize(_build_benchmark_windows(benchmark, overlap))
        word_counts, lazy_matches = _search(
            docs, windows, overlap, id_column, text_column
        )
        matches = materialize(lazy_matches)
        doc_groups, item_lookup = _group_matched_items(matches, windows)
        hit_lookup = Lookup.materialize(
            _merge_spans(matches).join(doc_groups, ROW_KEY), ROW_KEY
        )
        annotated = keep(materialize(attach(word_counts, hit_lookup).drop(ROW_KEY)))
        keep(item_lookup.frame)
    contaminated = attach(annotated.filter("mix IS NOT NULL"), item_lookup)
    return contaminated.unionByName(
        annotated.filter("mix IS NULL"), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_column),
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows where `find_contamination` finds no match, with all columns unchanged."""
    with workspace() as keep:
        windows = _build_benchmark_windows(benchmark, overlap)
        _, matches = _search(docs, windows, overlap, id_column, text_column)
        contaminated_keys = matches.select(
            ROW_KEY, F.lit(True).alias("is_hit")
        ).distinct()
        hit_lookup = Lookup.materialize(contaminated_keys, ROW_KEY)
        keep(hit_lookup.frame)
    annotated = join_by_row_key(docs, row_key(id_column, text_column), hit_lookup)
    return annotated.filter("is_hit IS NULL").select("doc.*")


def _search(
    docs: DataFrame,
    windows: DataFrame,
    overlap: OverlapConfig,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's id, row key and `n_words`, plus the window matches by row key."""
    key = row_key(id_column, text_column)
    text = to_valid_utf8(text_column).alias("text")
    keyed_docs = docs.select(F.col(id_column).alias("id"), key, text)
    shingles, metrics = materialize_observing(
        _explode_window_shingles(windows, overlap),
        n="approx_count_distinct(shingle)",
        widths="collect_set(width)",
        reach="coalesce(max(size), 1)",
    )
    shingle_filter = ShingleFilter.build(shingles, metrics["n"], metrics["widths"])
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, _count_shingle_frequencies(keyed_docs, shingle_filter)
        )
    )
    prefix_filter = ShingleFilter.build(prefixes, metrics["n"], metrics["widths"])

    probe_fn = partial(_probe_shingles, prefix_filter, metrics["reach"])
    probe_schema = "n_words long, shingle long, at long, context string"
    scanned = materialize(
        map_batches(
            keyed_docs,
            probe_fn,
            f"{keyed_docs.drop('text').schema.toDDL()}, {probe_schema}",
        )
    )
    probes = scanned.filter("shingle IS NOT NULL").drop("id")
    matches = _verify(
        salted_join(probes, prefixes, "shingle", "inner"), metrics["reach"]
    )
    return scanned.filter("shingle IS NULL").select("id", ROW_KEY, "n_words"), matches


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per `window` of each item, with its `size` in words and its `shingles`."""
    items = benchmark.select("item_id", to_valid_utf8("text").alias("text"))
    schema = f"{items.drop('text').schema.toDDL()}, window string, size long, shingles array<long>"
    return map_batches(items, partial(_extract_windows, overlap), schema)


def _explode_window_shingles(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Deduplicate windows and explode each into one row per `shingle` and its `offset`."""
    n_shingles = F.size("shingles")
    return (
        windows.drop("item_id")
        .distinct()
        .withColumn("width", F.col("size") - n_shingles + 1)
        .withColumn(
            "slack", F.floor(n_shingles * (1 - Decimal(str(overlap.containment))))
        )
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .drop("shingles")
    )


def _extract_windows(overlap: OverlapConfig, batches: Batches) -> Batches:
    for batch in batches:
        words = TokenizedBatch.split(batch["text"], NOT_ALPHANUMERIC)
        hashes, (_, all_starts, all_ends) = words.hashes(), words.windows(
            overlap.window_words
        )
        widths = np.minimum(all_ends - all_starts, overlap.shingle_words)
        for width in np.unique(widths):
            starts = all_starts[widths == width]
            ends = all_ends[widths == width]
            n_shingles = ends - starts - width + 1
            shingles = hash_rows(sliding_windows(hashes, width)).view(np.int64)[
                concat_ranges(starts, n_shingles)
            ]
            item_indices = np.searchsorted(words.first, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "window": pa.array(words.phrases(starts, ends), pa.string()),
                    "size": ends - starts,
                    "shingles": build_list_array(
                        shingles, lengths_to_offsets(n_shingles)
                    ),
                }
            )


def _count_shingle_frequencies(docs: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """Count the corpus-wide occurrences of each shingle that passes the `wanted` filter."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in batches:
            for *_, shingles in wanted.search(
                TokenizedBatch.split(batch["text"], NOT_ALPHANUMERIC)
            ):
                yield pa.record_batch(
                    list(np.unique_counts(shingles)), ["shingle", "n"]
                )

    partial_counts = map_batches(
        docs.select("text"), count_shingles, "shingle long, n long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's `slack` + 1 rarest shingles, where `slack` is the allowed mismatches."""
    by_rarity = Window.partitionBy("window").orderBy("frequency", "offset")
    return (
        salted_join(shingles, frequencies, "shingle")
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter("rarity <= slack + 1 AND frequency IS NOT NULL")
        .select(*shingles.columns)
    )


def _probe_shingles(wanted: ShingleFilter, reach: int, batches: Batches) -> Batches:
    """Yield one metadata row per text and one probe row per shingle that passes `wanted`.

    A probe's `context` holds the words within `reach` of the shingle's start.
    """
    column_names = ["id", ROW_KEY, "n_words", "shingle", "at", "context"]
    for batch in batches:
        words = TokenizedBatch.split(batch["text"], NOT_ALPHANUMERIC)
        doc_columns = [batch["id"], batch[ROW_KEY], pa.array(words.counts)]
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.string())
        ]
        yield pa.record_batch(doc_columns + null_columns, column_names)
        for hits in wanted.search(words):
            n_chunks = 1 + 2 * reach * len(hits[0]) // PROBE_WORDS
            for text_indices, starts, shingles in zip(
                *(np.array_split(values, n_chunks) for values in hits)
            ):
                text_starts = words.first[text_indices]
                text_ends = words.first[text_indices + 1]
                contexts = words.phrases(
                    np.maximum(starts - reach + 1, text_starts),
                    np.minimum(starts + reach, text_ends),
                )
                probe_columns = [
                    shingles,
                    starts - text_starts,
                    pa.array(contexts, pa.string()),
                ]
                yield pa.record_batch(
                    [column.take(text_indices) for column in doc_columns]
                    + probe_columns,
                    column_names,
                )


def _verify(candidates: DataFrame, reach: int) -> DataFrame:
    """Verify candidates against their full window and return each match's `start` and `end`."""
    start = F.col("at") - F.col("offset")
    size = F.col("size")
    is_long_enough = size <= F.col("n_words")
    in_bounds = start.between(0, F.col("n_words") - size)
    context_offset = F.least("at", F.lit(reach - 1)) - F.col("offset")
    candidate_words = F.slice(F.split("context", " "), context_offset + 1, size)
    word_mismatches = F.zip_with(
        candidate_words,
        F.split("window", " "),
        lambda actual, expected: actual != expected,
    )
    mismatched_shingles = F.filter(
        F.sequence(F.lit(1), size - F.col("width") + 1),
        lambda position: F.array_contains(
            F.slice("differs", position, F.col("width")), True
        ),
    )
    return (
        candidates.filter(is_long_enough & in_bounds)
        .withColumn("differs", F.explode(F.array(word_mismatches)))
        .filter(F.size(mismatched_shingles) <= F.col("slack"))
        .select(ROW_KEY, "window", start.alias("start"), (start + size).alias("end"))
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into `spans` covering `n_hit` words."""
    by_start = Window.partitionBy(ROW_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(previous_max_end, F.lit(-1)), F.col("start")
    )
    return (
        matches.groupBy(ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(by_start))
        .withColumn("end", F.max("end").over(Window.partitionBy(ROW_KEY, "start")))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .withColumn(
            "n_hit",
            F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
    )


def _group_matched_items(
    matches: DataFrame, windows: DataFrame
) -> tuple[DataFrame, Lookup]:
    """Return each document's group key, `mix`, and a lookup from that key to `item_ids`.

    `mix` is a digest of the item sets that the document matched. Item ids are collected only for
    matched windows, so no intermediate list is longer than one in the result.
    """
    matched_windows = salted_join(
        windows, matches.select("window").distinct(), "window", "left_semi"
    )
    window_items = matched_windows.groupBy("window").agg(
        _collect_sorted_set("item_id").alias("item_ids")
    )
    item_sets = materialize(window_items.withColumn("item_set", _digest("item_ids")))
    matched_sets = salted_join(
        matches, item_sets.select("window", "item_set"), "window", "inner"
    )
    doc_item_sets = matched_sets.groupBy(ROW_KEY).agg(
        _collect_sorted_set("item_set").alias("item_sets")
    )
    doc_groups = materialize(doc_item_sets.withColumn("mix", _digest("item_sets")))

    group_sets = doc_groups.select(
        "mix", F.explode("item_sets").alias("item_set")
    ).distinct()
    group_members = group_sets.join(
        item_sets.select("item_set", "item_ids").distinct(), "item_set"
    )
    exploded_items = group_members.select(
        "mix", F.explode_outer("item_ids").alias("item_id")
    )
    group_items = exploded_items.groupBy("mix").agg(
        _collect_sorted_set("item_id").alias("item_ids")
    )
    return doc_groups.select(ROW_KEY, "mix"), Lookup.materialize(group_items, "mix")


def _collect_sorted_set(column: str) -> Column:
    return F.sort_array(F.collect_set(column))


def _digest(column: str) -> Column:
    return F.sha2(F.to_json(column), 256)
