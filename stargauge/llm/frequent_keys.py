"""Find the frequent byte-string keys in a corpus and return their ranks to the source blocks.

Most keys in a block are rare, and storing them as Spark rows would cost ten times their size.
Instead, each block sends one packed message to each key shard. The shard sums the counts, ranks its
frequent keys, and responds to each message with the ranks of those keys only. A block sends each
key once, regardless of its frequency.

The numbers of blocks and shards both grow with the corpus, so with many shards messages would
shrink to single keys. In that case a block sends one message per span of shards to a relay, which
combines its input into a new block and later propagates the responses back. This partial
aggregation also prevents skew from keys that occur in every block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm import varints
from stargauge.llm.arrays import (
    build_binary_array,
    build_list_array,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    owners,
    build_struct_array,
)
from stargauge.llm.frames import Batches, map_batches
from stargauge.llm.hash_arrays import get_shard_ids
from stargauge.llm.words import hash_strings
from stargauge.sources.scratch import materialize, release

# Packed keys of a block or message: number of keys, concatenated bytes, lengths and counts.
KEYS_SCHEMA = "n_keys long, keys binary, lengths binary, counts binary"
SHUFFLE_MESSAGE_SCHEMA = f"{KEYS_SCHEMA}, places binary, block long, shard int"
# `receipts` holds sender metadata per message; `which` maps received keys to the relay's own keys.
RELAY_SCHEMA = (
    f"{KEYS_SCHEMA}, block long, which binary, "
    "receipts array<struct<block: long, n_keys: long, places: binary>>"
)
RESPONSE_SCHEMA = "answer struct<block: long, places: binary, ranks: binary>"
RANK_RESULT_SCHEMA = (
    f"frequent struct<rank: long, key: binary, n: long>, {RESPONSE_SCHEMA}"
)
# Target size of a shard or relay. The byte limit reduces the number of keys when they are long.
SHARD_KEYS = 2**20
SHARD_BYTES = 2**24
# Maximum number of messages sent by one block or relay.
FAN_OUT = 512


class KeyCounts(NamedTuple):
    """The `frequent` keys with their total count `n` and `rank`, and the per-block `answers`.

    Ranks are assigned round-robin across shards, by descending count within each shard. In
    `answers`, `found` lists the packed positions (`places`) and `ranks` of a block's frequent keys.
    """

    frequent: DataFrame
    answers: DataFrame


def pack_keys(
    keys: pa.Array, counts: np.ndarray, boundaries: np.ndarray
) -> dict[str, pa.Array]:
    """Pack non-empty keys into `KEYS_SCHEMA` columns, one row per pair of adjacent `boundaries`."""
    data, offsets = flatten_bytes(keys)
    return {
        "n_keys": pa.array(np.diff(boundaries)),
        "keys": build_binary_array(data, offsets[boundaries]).cast(pa.binary()),
        "lengths": varints.encode(np.diff(offsets), boundaries),
        "counts": varints.encode(counts, boundaries),
    }


def count_keys(
    blocks: DataFrame, n_keys: int, n_bytes: int, min_count: int
) -> KeyCounts:
    """Sum key counts over materialized blocks, which hold `n_keys` keys and `n_bytes` in total."""
    n_shards = 1 + max(n_keys // SHARD_KEYS, n_bytes // SHARD_BYTES)

    def shuffle(
        span: int, reducer: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        packed = stages[-1].select("block", "keys", "lengths", "counts")
        messages = map_batches(
            packed, partial(_partition_keys, n_shards, span), SHUFFLE_MESSAGE_SCHEMA
        )
        return materialize(
            map_batches(messages.repartitionById(n_shards, "shard"), reducer, schema)
        )

    stages = [blocks]
    for span in plan_relay_spans(n_shards):
        stages.append(shuffle(span, _combine_messages, RELAY_SCHEMA))
    responses = ranked = shuffle(
        1, partial(_rank_frequent_keys, n_shards, min_count), RANK_RESULT_SCHEMA
    )
    for relays in reversed(stages[1:]):
        requests = relays.select("block", "n_keys", "which", "receipts")
        joined = requests.join(
            _group_responses_by_block(responses).hint("merge"), "block"
        )
        responses = materialize(map_batches(joined, _propagate_ranks, RESPONSE_SCHEMA))
        release(relays)
    return KeyCounts(
        ranked.select("frequent.*").filter("rank IS NOT NULL"),
        _group_responses_by_block(responses),
    )


def plan_relay_spans(n_shards: int) -> list[int]:
    """Return the shards per message for each hop but the last, using equal fan-out per hop."""
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_shards)
    fan_out = next(n for n in count(1) if n**n_hops >= n_shards)
    return [fan_out**n for n in reversed(range(1, n_hops))]


def iter_single_row_batches(batches: Batches) -> Batches:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _group_responses_by_block(responses: DataFrame) -> DataFrame:
    matches = F.collect_list(F.struct("places", "ranks")).alias("found")
    return (
        responses.select("answer.*")
        .filter("block IS NOT NULL")
        .groupBy("block")
        .agg(matches)
    )


def _unpack_keys(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    offsets = lengths_to_offsets(varints.decode(batch["lengths"]))
    return build_binary_array(flatten_bytes(batch["keys"])[0], offsets), varints.decode(
        batch["counts"]
    )


def _partition_keys(n_shards: int, span: int, batches: Batches) -> Batches:
    """Yield one message per block and shard span, routed within the span by the block ID's hash."""
    for block in iter_single_row_batches(batches):
        keys, counts = _unpack_keys(block)
        span_ids = get_shard_ids(hash_strings(*flatten_bytes(keys)), n_shards) // span
        positions = np.argsort(span_ids, kind="stable")
        boundaries = _find_run_boundaries(span_ids.take(positions))
        block_id = block["block"][0]
        span_starts = span_ids[positions[boundaries[:-1]]].astype(np.int64) * span
        shard_offsets = xxhash.xxh32_intdigest(b"%d" % block_id.as_py()) % np.minimum(
            span, n_shards - span_starts
        )
        routing_columns = {
            "places": varints.encode(positions, boundaries),
            "block": pa.repeat(block_id, len(span_starts)),
            "shard": (span_starts + shard_offsets).astype(np.int32),
        }
        yield pa.record_batch(
            pack_keys(keys.take(positions), counts.take(positions), boundaries)
            | routing_columns
        )


def _sum_key_counts(
    messages: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total counts, and each received key's dictionary index."""
    keys, counts = _unpack_keys(messages)
    encoded = keys.dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, key_indices, counts)
    return encoded.dictionary, totals, key_indices


def _combine_messages(batches: Batches) -> Batches:
    if not (received := list(batches)):
        return
    messages = pa.concat_batches(received)
    keys, totals, key_indices = _sum_key_counts(messages)
    relay_columns = {
        "block": messages["shard"][:1].cast(pa.int64()),
        "which": varints.encode(
            key_indices.astype(np.int64), np.array([0, len(key_indices)])
        ),
        "receipts": build_list_array(
            _get_sender_metadata(messages), [0, len(messages)]
        ),
    }
    yield pa.record_batch(
        pack_keys(keys, totals, np.array([0, len(keys)])) | relay_columns
    )


def _rank_frequent_keys(n_shards: int, min_count: int, batches: Batches) -> Batches:
    if not (received := list(batches)):
        return
    messages = pa.concat_batches(received)
    keys, totals, key_indices = _sum_key_counts(messages)
    frequent_ids = np.flatnonzero(totals >= min_count)
    frequent_ids = frequent_ids[np.argsort(-totals[frequent_ids])]
    key_ranks = np.full(len(totals), -1)
    key_ranks[frequent_ids] = messages["shard"][0].as_py() + n_shards * np.arange(
        len(frequent_ids)
    )
    frequent = build_struct_array(
        rank=key_ranks[frequent_ids],
        key=keys.take(frequent_ids).cast(pa.binary()),
        n=totals[frequent_ids],
    )
    responses = _build_responses(
        _get_sender_metadata(messages), key_ranks.take(key_indices)
    )
    yield pa.record_batch(
        {"frequent": frequent, "answer": pa.nulls(len(frequent), responses.type)}
    )
    yield pa.record_batch(
        {"frequent": pa.nulls(len(responses), frequent.type), "answer": responses}
    )


def _propagate_ranks(batches: Batches) -> Batches:
    for relay in iter_single_row_batches(batches):
        key_ranks = np.full(relay["n_keys"][0].as_py(), -1)
        matches = relay["found"].flatten()
        key_ranks[varints.decode(matches.field("places"))] = varints.decode(
            matches.field("ranks")
        )
        ranks = key_ranks.take(varints.decode(relay["which"]))
        yield pa.record_batch(
            {"answer": _build_responses(relay["receipts"].flatten(), ranks)}
        )


def _get_sender_metadata(messages: pa.RecordBatch) -> pa.StructArray:
    return messages.select(["block", "n_keys", "places"]).to_struct_array()


def _build_responses(receipts: pa.StructArray, ranks: np.ndarray) -> pa.StructArray:
    """Build a response for each message with a frequent key. Infrequent keys have rank -1."""
    frequent_indices = np.flatnonzero(ranks >= 0)
    senders = owners(receipts.field("n_keys").to_numpy()).take(frequent_indices)
    boundaries = _find_run_boundaries(senders)
    return build_struct_array(
        block=receipts.field("block").take(senders[boundaries[:-1]]),
        places=varints.encode(
            varints.decode(receipts.field("places")).take(frequent_indices), boundaries
        ),
        ranks=varints.encode(ranks.take(frequent_indices), boundaries),
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(values)), len(values))
