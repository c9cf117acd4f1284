"""Near-duplicate detection with SimHash (Charikar, 2002) and a similarity join on binary tries.

Exact duplicates share a fingerprint, so only distinct fingerprints are joined. A single trie cannot
be partitioned across tasks, so the bits are split into `max_distance + 1` blocks. Two fingerprints
within that Hamming distance match on at least one block, and with that block as the prefix they
fall in the same subtrie. Subtries are joined independently (see `trie`), and oversized ones are
split recursively. Tasks emit a spanning forest instead of all pairs, and `components` merges the
forests into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stargauge.llm.arrays import owners, build_struct_array
from stargauge.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from stargauge.llm.frames import (
    ROW_KEY,
    Batches,
    with_arrow_columns,
    join_by_row_key,
    map_batches,
    row_key,
    to_valid_utf8,
)
from stargauge.llm.trie import N_BITS, Tries
from stargauge.llm.words import TokenizedBatch
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.skew import salted_join
from stargauge.sources.scratch import materialize, workspace

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance of a match, and maximum leaves per subtrie."""

    shingle_words: int = 3
    max_distance: int = 3
    max_subtrie: int = 2**15

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= 2**self.max_distance <= self.max_subtrie:
            raise ValueError(
                "a shingle needs a word, and a subtrie 2**max_distance leaves"
            )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Compute the SimHash fingerprint of each text.

        A bit is set if it is set in over half of the shingles' XXH64 hashes, duplicates included.
        """
        words = TokenizedBatch.split(texts)
        n_shingles, starts, ends = words.windows(self.shingle_words)
        digests = map(xxh64_intdigest, words.phrases(starts, ends), repeat(HASH_SEED))
        hash_bytes = (
            np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(float)
        row_offsets = 256 * owners(n_shingles)
        result = np.empty((len(texts), 8), np.uint8)
        for byte_index in range(8):
            byte_counts = np.bincount(
                row_offsets + hash_bytes[:, byte_index], minlength=256 * len(texts)
            )
            bit_counts = byte_counts.reshape(-1, 256) @ byte_to_bits
            result[:, byte_index] = np.packbits(2 * bit_counts > n_shingles[:, None])
        return result.view("<i8").ravel()


def group_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, the `fingerprint` of its full text, and `component_id`, the smallest id
    in its connected component, including its own. Other columns are ignored.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint zero
    and are matched like any other; tied bits are zero. Duplicate rows are preserved. Rows with a
    null id are matched too, and `component_id` is null only if every id in the group is null. Empty
    input gives no rows.
    """
    groups = _assign_duplicate_groups(docs, config, id_column, text_column)
    component_id = F.col("keeper.id").alias("component_id")
    return groups.select(F.col("id").alias(id_column), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from `group_near_duplicates`, with all its columns unchanged.

    The row with the smallest id (nulls last) is kept, and only once even if it is duplicated.
    """
    with workspace() as keep:
        keeper_counts = Lookup.materialize(
            _assign_duplicate_groups(docs, config, id_column, text_column)
            .filter("n_members > 1")
            .groupBy(ROW_KEY)
            .agg(
                F.count_if(F.col("keeper")[ROW_KEY] == F.col(ROW_KEY)).alias(
                    "n_keepers"
                )
            )
            .filter("n_keepers != 1"),
            ROW_KEY,
        )
        keep(keeper_counts.frame)
    joined = join_by_row_key(docs, row_key(id_column, text_column), keeper_counts)
    deduplicated = joined.filter("n_keepers IS NULL")
    if not keeper_counts.frame.filter("n_keepers > 1").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("n_keepers > 1").dropDuplicates([ROW_KEY])
        )
    return deduplicated.select("doc.*")


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance`.

    The input fingerprints are expected to be distinct.
    """
    partition = partial(_partition_into_subtries, n_blocks=config.max_distance + 1)
    members = partition(fingerprints.selectExpr("fingerprint", "0L AS mask"), [0])
    small_partitions = []
    while True:
        sizes = members.groupBy("subtrie").agg(F.count("*").alias("n"))
        oversized = Lookup.materialize(
            sizes.filter(F.col("n") > config.max_subtrie), "subtrie"
        )
        if oversized.n_bytes == 0:
            small_partitions.append(members)
            break
        joined = attach(members, oversized, reused=True)
        small_partitions.append(joined.filter("n IS NULL").select(*members.columns))
        oversized_members = joined.filter("n IS NOT NULL")
        masks = [
            row.mask for row in oversized_members.select("mask").distinct().collect()
        ]
        # Deduplicate, because splitting in different orders can produce the same mask.
        members = materialize(partition(oversized_members, masks).distinct())
    leaves = F.collect_set("fingerprint").alias("leaves")
    subtries = reduce(DataFrame.union, small_partitions).groupBy("subtrie").agg(leaves)
    joinable = subtries.filter(F.size("leaves") > 1).select("leaves")
    return map_batches(
        joinable, partial(_join_subtries, config.max_distance), EDGE_SCHEMA
    )


def _assign_duplicate_groups(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's id, key and fingerprint, with its group's `n_members` and `keeper` row."""

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        return build_struct_array(fingerprint=config.fingerprints(texts))

    key = row_key(id_column, text_column)
    text = to_valid_utf8(text_column).alias("text")
    rows = docs.select(F.col(id_column).alias("id"), key, text)
    canonical_row = F.min(
        F.struct(F.isnull("id").alias("is_unnamed"), "id", ROW_KEY)
    ).alias("keeper")
    with workspace() as keep:
        fingerprinted = materialize(
            with_arrow_columns(
                rows, F.col("text"), compute_fingerprints, "fingerprint bigint"
            ).drop("text")
        )
        distinct_fingerprints = materialize(
            fingerprinted.select("fingerprint").distinct()
        )
        roots = connected_components(link_fingerprints(distinct_fingerprints, config))
        joined = salted_join(
            fingerprinted, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
        members = keep(
            materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))
        )
        group_stats = members.groupBy("root").agg(
            canonical_row, F.count("*").alias("n_members")
        )
        groups = keep(materialize(group_stats))
    return salted_join(members, groups, "root")


def _partition_into_subtries(
    members: DataFrame, masks: list[int], n_blocks: int
) -> DataFrame:
    """Assign each fingerprint to one subtrie per block of the bits not yet set in its `mask`."""

    def extend_mask(mask: int) -> list[int]:
        unset_bits = [bit for bit in range(N_BITS) if not mask >> bit & 1]
        blocks = np.array_split(
            np.left_shift(1, np.array(unset_bits, np.int64)), n_blocks
        )
        return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]

    mask_to_children = F.create_map(
        *map(F.lit, chain(*((mask, extend_mask(mask)) for mask in masks)))
    )
    child_masks = mask_to_children.cast("map<bigint, array<bigint>>")[F.col("mask")]
    exploded = members.select("fingerprint", F.explode(child_masks).alias("mask"))
    return exploded.withColumn("subtrie", F.expr("xxhash64(mask, fingerprint & mask)"))


def _join_subtries(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        leaves = batch["leaves"].flatten().to_numpy().view(np.uint64)
        subtrie_ids = owners(batch["leaves"].value_lengths().to_numpy())
        leaves = leaves[np.lexsort((leaves, subtrie_ids))]
        forest = UnionFind(len(leaves))
        for pairs in Tries.build(subtrie_ids, leaves).close_pairs(max_distance):
            forest.unite(pairs)
        yield forest.links(leaves.view(np.int64))
