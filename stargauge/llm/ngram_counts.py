"""Count all word n-grams in a corpus for Kneser-Ney smoothing, one order at a time.

Words are first mapped to ids, with the lowest ids for the most frequent. Each shuffle then
hash-partitions the n-grams of one order, so word frequency does not skew the shards. A task
aggregates and saves its shard, then emits the input for the next lower order: each n-gram counts as
one predecessor of its suffix and one follower of its prefix.

A count table is an array with one row per word position, followed by one row per count field. It is
shuffled as varint-encoded messages, which take about four bytes per n-gram, a tenth of a Spark row.
Each table is split into a bounded number of messages. If there are more shards than that,
intermediate stages route to groups of shards, which avoids small messages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm import varints
from stargauge.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sliding_windows,
)
from stargauge.llm.frames import Batches, map_batches
from stargauge.llm.hash_arrays import HashArrays, Shard, bundle_shards, get_shard_ids
from stargauge.llm.words import TokenizedBatch
from stargauge.sources.scratch import materialize_observing, release

# Reserved ids that precede the word ids, and the sentinel hash for the end-of-text token.
UNKNOWN, START, FIRST_WORD = range(3)
END_HASH = 0
# Per-n-gram statistics. Below the highest order, `count` is the number of predecessors. The other
# fields describe the followers: their total count, and how many have a count of 1, 2 and over 2.
COUNT_FIELDS = ("count", "total", "once", "twice", "more")

# Maximum number of n-grams that a task extracts at a time or buffers before aggregating.
STRETCH = 2**20
# Messages are sorted by this many leading words. Each is delta-encoded against the previous n-gram,
# restarting whenever an earlier word changes.
STEPPED_WORDS = 2


@dataclass(frozen=True)
class Vocabulary:
    """Location and size of the lookup table that stores each training token's id and count."""

    folder: str
    n_shards: int
    n_tokens: int
    n_distinct: int
    n_bytes: int = 0

    def open(self) -> HashArrays:
        """Open the lookup table for use in a task."""
        return HashArrays(self.folder, self.n_shards)


@dataclass(frozen=True)
class TokenBatch:
    """A batch of texts as token `ids`, each left-padded with START tokens to fill a context.

    `places` holds the token positions, `counts` their training counts, and `sizes` the number of
    tokens per text.
    """

    ids: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashArrays, order: int) -> TokenBatch:
        """Build a batch by looking up each text's words and end-of-text token."""
        hashes, sizes = _token_hashes(texts)
        token_ids, counts = vocabulary.find_repetitive(hashes).T
        starts = lengths_to_offsets(sizes + order - 1)
        ids = np.full(starts[-1], START)
        positions = concat_ranges(starts[:-1] + order - 1, sizes)
        ids[positions] = token_ids
        return cls(ids, positions, counts, sizes)

    def stretches(self, order: int) -> Iterator[np.ndarray]:
        """Yield overlapping chunks of `ids` so that each n-gram falls in exactly one chunk."""
        for start in range(0, len(self.ids) - order + 1, STRETCH):
            yield self.ids[start : start + STRETCH + order - 1]


class ShuffleStage(NamedTuple):
    """One stage of a multi-stage shuffle, routing n-grams to their group of `span` shards."""

    n_shards: int
    span: int = 1

    @classmethod
    def route(cls, n_shards: int, fan_out: int) -> list[ShuffleStage]:
        """Plan the fewest stages such that no task writes to more than `fan_out` partitions."""
        n_hops = next(n for n in range(1, 64) if fan_out**n >= n_shards)
        radix = min(fan_out, math.ceil(n_shards ** (1 / n_hops)))
        return [
            cls(n_shards, radix**hops_left) for hops_left in reversed(range(n_hops))
        ]

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return each hash's target partition, spreading senders across a group's partitions."""
        shards = get_shard_ids(keys, self.n_shards)
        if self.span == 1:
            return shards
        group_starts = np.arange(self.n_shards) // self.span * self.span
        offsets = TaskContext.get().partitionId() % np.minimum(
            self.span, self.n_shards - group_starts
        )
        return (group_starts + offsets).take(shards)


def count_words(
    texts: DataFrame, staging: str, folder: str, shard_entries: int
) -> Vocabulary:
    """Count the tokens in the `text` column, assign ids, and write to `folder` via `staging`."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            hashes, _ = _token_hashes(batch["text"])
            yield pa.record_batch(
                list(np.unique_counts(hashes.view(np.int64))), ["key", "n"]
            )

    partial_counts = map_batches(texts, count_tokens, "key long, n long")
    word_counts = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
    words, totals = materialize_observing(
        word_counts, n_tokens="nvl(sum(n), 0)", n_distinct="count(*)"
    )
    vocabulary = Vocabulary(folder, 1 + totals["n_distinct"] // shard_entries, **totals)
    shard_id = F.pmod("key", F.lit(vocabulary.n_shards)).cast("int")
    partitioned = words.repartitionById(vocabulary.n_shards, shard_id)
    _force_execution(
        map_batches(
            partitioned, partial(_store_words, vocabulary, staging), "shard int"
        )
    )
    release(words)
    n_bytes = bundle_shards(texts.sparkSession, staging, folder, vocabulary.n_shards)
    return replace(vocabulary, n_bytes=n_bytes)


def count_ngrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    folders: list[str],
    n_shards: list[int],
    fan_out: int,
) -> None:
    """Count and save n-grams. `folders` and `n_shards` have one entry per order, starting at 1."""
    order = len(folders)
    routes = [ShuffleStage.route(n, fan_out) for n in n_shards]
    extract = partial(_extract_ngrams, vocabulary, order, routes[-1][0])
    messages = map_batches(texts, extract, _build_message_schema(order + 1))
    for size in range(order, 0, -1):
        n_rows = size + (1 if size == order else len(COUNT_FIELDS))
        partitioned = messages.repartitionById(n_shards[size - 1], "shard")
        for hop in routes[size - 1][1:]:
            messages = map_batches(
                partitioned,
                partial(_combine_messages, size, hop),
                _build_message_schema(n_rows),
            )
            partitioned = messages.repartitionById(hop.n_shards, "shard")
        lower_order_hop = routes[size - 2][0] if size > 1 else None
        store = partial(_store_ngrams, folders[size - 1], size, n_rows, lower_order_hop)
        messages = map_batches(
            partitioned, store, _build_message_schema(size - 1 + len(COUNT_FIELDS))
        )
    _force_execution(messages)


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBatch.split(texts)
    return np.insert(words.hashes(), words.first[1:], END_HASH), words.counts + 1


def _store_words(vocabulary: Vocabulary, staging: str, batches: Batches) -> Batches:
    """Save a vocabulary shard, with ids in descending frequency and interleaved across shards."""
    shard_id = TaskContext.get().partitionId()
    keys, counts = np.hstack(
        [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    ids = np.empty(len(keys), np.int64)
    allocated_ids = FIRST_WORD + shard_id + vocabulary.n_shards * np.arange(len(keys))
    ids[np.lexsort((keys, -counts))] = allocated_ids
    order = np.argsort(keys.view(np.uint64))
    shard = Shard.build(
        keys.view(np.uint64)[order], np.stack([ids, counts])[:, order], exact=True
    )
    shard.save(staging, shard_id)
    return iter(())


def _extract_ngrams(
    vocabulary: Vocabulary, order: int, hop: ShuffleStage, batches: Batches
) -> Batches:
    lookup = vocabulary.open()
    for batch in batches:
        for ids in TokenBatch.of(batch["text"], lookup, order).stretches(order):
            columns = sliding_windows(ids, order)
            table = np.stack([*columns, np.ones_like(columns[0])])
            yield from _pack_messages(
                table.compress(columns[-1] != START, axis=1), order, hop
            )


def _combine_messages(size: int, hop: ShuffleStage, batches: Batches) -> Batches:
    tables = []
    for batch in batches:
        tables.append(_unpack_messages(batch, size))
        if sum(part.shape[1] for part in tables) >= STRETCH:
            yield from _pack_messages(np.hstack(tables), size, hop)
            tables = []
    if tables:
        yield from _pack_messages(np.hstack(tables), size, hop)


def _store_ngrams(
    folder: str, size: int, n_rows: int, downward: ShuffleStage | None, batches: Batches
) -> Batches:
    tables = [np.empty((n_rows, 0), np.int64)]
    for batch in batches:
        if sum(part.shape[1] for part in tables[1:]) > STRETCH:
            tables = [_merge_count_tables(tables, size)]
        tables.append(_unpack_messages(batch, size))
    table = _merge_count_tables(tables, size)
    Shard.build(hash_rows(table[:size]), table[size:]).save(
        folder, TaskContext.get().partitionId()
    )

    *words, counts = table[: size + 1].compress(table[size] > 0, axis=1)
    if downward and len(counts):
        zeros = np.zeros_like(counts)
        ones = np.ones_like(counts)
        prefix_rows = [*words[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
        suffix_rows = [*words[1:], ones, zeros, zeros, zeros, zeros]
        for rows in (prefix_rows, suffix_rows):
            yield from _pack_messages(np.stack(rows), size - 1, downward)


def _merge_count_tables(tables: list[np.ndarray], size: int) -> np.ndarray:
    """Sum count tables into one, sorted by n-gram hash. Clears the input list to save memory."""
    table = np.hstack(tables)
    tables.clear()
    return _sum_ngram_counts(table, size, np.argsort(hash_rows(table[:size])))[0]


def _sum_ngram_counts(
    table: np.ndarray, size: int, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal n-grams adjacent in `order`. Also return each group's first index."""
    words = table[:size].take(order, axis=1)
    starts = np.flatnonzero(is_run_start(*words))
    sums = np.zeros((len(table), len(starts)), np.int64)
    offsets = np.append(starts, len(order))
    sums[:size] = words.take(starts, axis=1)
    for row in range(size, len(table)):
        if table[row].any():
            sums[row] = np.diff(
                lengths_to_offsets(table[row].take(order)).take(offsets)
            )
    return sums, order.take(starts)


def _pack_messages(table: np.ndarray, size: int, hop: ShuffleStage) -> Batches:
    """Pre-aggregate a count table and split it into shuffle messages.

    Singleton n-grams are packed separately: their counts are identical, so shuffle compression
    reduces them to almost nothing.
    """
    keys = hash_rows(table[:size])
    shards = hop.addresses(keys)
    table, first_indices = _sum_ngram_counts(
        table, size, _argsort_rows([shards, *table[:size][:STEPPED_WORDS]], keys)
    )
    is_singleton = table[size:].max(axis=0) == 1
    for mask in (is_singleton, ~is_singleton):
        yield _parcels(
            table.compress(mask, axis=1), size, shards.take(first_indices[mask])
        )


def _argsort_rows(fields: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Return indices that sort rows by `fields`. Rows with equal hashes are usually adjacent."""
    widths = [int(field.max()).bit_length() for field in fields]
    if sum(widths) > 64:
        return np.lexsort([hashes, *reversed(fields)])
    for field, width in zip(reversed(fields), reversed(widths)):
        hashes = field.astype(np.uint64) << (64 - width) | hashes >> width
    return np.argsort(hashes)


def _parcels(table: np.ndarray, size: int, shards: np.ndarray) -> pa.RecordBatch:
    """Encode one message per run of equal `shards` values. Modifies `table` in place."""
    is_restart = is_run_start(shards)
    offsets = np.append(np.flatnonzero(is_restart), len(shards))
    for words in table[:size][:STEPPED_WORDS]:
        words[1:] -= words[:-1] * ~is_restart[1:]
        is_restart |= words != 0
    encoded_rows = {
        f"row{i}": varints.encode(row, offsets) for i, row in enumerate(table)
    }
    shard_ids = shards[offsets[:-1]].astype(np.int32)
    return pa.record_batch({"shard": shard_ids, "n": np.diff(offsets), **encoded_rows})


def _unpack_messages(messages: pa.RecordBatch, size: int) -> np.ndarray:
    table = np.stack(
        [*map(varints.decode, messages.drop_columns(["shard", "n"]).columns)]
    )
    is_restart = np.zeros(table.shape[1], bool)
    is_restart[lengths_to_offsets(messages["n"].to_numpy())[:-1]] = True
    for words in table[:size][:STEPPED_WORDS]:
        prefix_sums = lengths_to_offsets(words)
        bases = np.maximum.accumulate(prefix_sums[:-1] * is_restart)
        is_restart |= words != 0
        words[:] = prefix_sums[1:] - bases
    return table


def _build_message_schema(n_rows: int) -> str:
    return ", ".join(
        ["shard int", "n long", *(f"row{n} binary" for n in range(n_rows))]
    )


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()
