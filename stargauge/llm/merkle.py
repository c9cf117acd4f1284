"""Build a Merkle manifest: a root hash for the dataset and an inclusion proof for every row.

Each source has a tree over its row hashes, and a top-level tree combines the source subroots. Each
level is a DataFrame of nodes in which a run of `fanout` consecutive nodes shares a parent. Windows
are partitioned by small blocks of runs, so a source of any size is distributed across all tasks.
Siblings come from lag and lead columns at fixed offsets, masked by the node's slot and run length.
The first node of each run computes the parent hash.

Upper levels are materialized with their siblings, and proofs are propagated down from the root.
Leaf proofs dominate the data size, so they are assembled after the last shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.ordering import number_in_groups, number_rows
from stargauge.sources.scratch import materialize, materialize_observing, release

FANOUT = 16
BLOCK_RUNS = 8
NULL_FIELD = "-"
# Node columns: tree id, zero-based position in the level, node count of the level, and hash.
NODE = ("tree", "position", "width", "hash")


@dataclass(frozen=True)
class Manifest:
    """The Merkle `root`, the `sources` with their `n_rows` and `subroot`, and per-row `entries`.

    An entry's `proof` has one step per level, from its leaf to the root. Each step holds the `left`
    and `right` sibling hashes, concatenated into one string per side.
    """

    root: str | None
    sources: DataFrame
    entries: DataFrame


def leaf_hash(*columns: str) -> Column:
    """Return the SHA-256 of the columns, each encoded as `<UTF-8 length>:<text>`, or `-` if null.

    Length prefixes make field boundaries unambiguous and distinguish null from empty strings.
    Values are never truncated.
    """
    texts = (F.col(name).cast("string") for name in columns)
    prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _hash(*(F.coalesce(field, F.lit(NULL_FIELD)) for field in prefixed))


def build_manifest(
    df: DataFrame,
    fanout: int = FANOUT,
    leaf_column: str = "leaf",
    source_column: str = "source",
    id_column: str = "doc_id",
) -> Manifest:
    """Build a manifest from rows with a `leaf_hash`. All columns are shuffled, so drop text first.

    Sources and their leaves are sorted ascending, nulls first, with id ties broken by leaf hash.
    Each duplicate row gets its own leaf, and a null leaf is treated as an empty string. A run of
    one node is hashed like any other, unless it is the only node in its level. Empty input has no
    root. Entries are the input rows plus `subroot` and `proof`, replacing columns of those names.
    """
    if fanout < 2:
        raise ValueError("a parent needs room for at least two children")
    keys = F.col(source_column).alias("source"), F.col(id_column).alias("id")
    leaf = F.coalesce(leaf_column, F.lit("")).alias("hash")
    leaves = materialize(df.select(*keys, leaf, F.struct("*").alias("row")))
    numbered = number_in_groups(leaves, "source", [F.col("id"), F.col("hash")])
    release(leaves)
    levels = _build_tree_levels(
        numbered.withColumnsRenamed({"group_id": "tree", "group_size": "width"}), fanout
    )

    subroots = number_rows(_get_tree_roots(levels), [F.col("tree")], "number")
    node_exprs = (
        "0L AS tree",
        "number - 1 AS position",
        f"{subroots.count()}L AS width",
        "hash",
    )
    top_levels = _build_tree_levels(
        subroots.selectExpr("tree AS id", "height", *node_exprs), fanout
    )
    root_df = _get_tree_roots(top_levels)
    empty_proof = F.array().cast("array<struct<left: string, right: string>>")
    top_proofs = _propagate_proofs(
        top_levels, root_df.withColumn("proof", empty_proof), fanout
    )
    subroot_proofs = materialize(
        top_proofs.selectExpr("id AS tree", "height", "hash", "proof")
    )

    leaf_proofs = _propagate_proofs(levels, subroot_proofs, fanout)
    entry = (
        F.col("row")
        .withField("subroot", F.col("top"))
        .withField("proof", F.col("proof"))
    )
    sources = levels[0].filter("position = 0").drop("hash").join(subroots, "tree")
    return Manifest(
        root=next((row.hash for row in root_df.collect()), None),
        sources=sources.selectExpr("source", "width AS n_rows", "hash AS subroot"),
        entries=leaf_proofs.select(entry.alias("entry")).select("entry.*"),
    )


def fold_proof(leaf_column: str, proof_column: str) -> Column:
    """Recompute the root from a leaf and its proof. Only unmodified rows match the manifest root."""
    leaf = F.coalesce(leaf_column, F.lit(""))
    return F.aggregate(
        proof_column, leaf, lambda acc, step: _hash(step.left, acc, step.right)
    )


def proof_text(proof_column: str) -> Column:
    """Concatenate all hashes in a proof, level by level and from left to right."""
    return F.array_join(
        F.transform(proof_column, lambda step: F.concat(step.left, step.right)), ""
    )


def _build_tree_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Build tree levels from `NODE` rows. Every level above the leaves includes sibling hashes."""
    levels = [leaves]
    children = _with_siblings(leaves.select(*NODE), fanout)
    while True:
        parents = children.filter(f"width > 1 AND position % {fanout} = 0").selectExpr(
            "tree",
            f"position div {fanout} AS position",
            f"(width + {fanout - 1}) div {fanout} AS width",
            "sha2(concat(hash, `right`), 256) AS hash",
        )
        children, metrics = materialize_observing(
            _with_siblings(parents, fanout), widest="max(width)"
        )
        levels.append(children)
        if metrics["widest"] in (None, 1):
            return levels


def _get_tree_roots(levels: list[DataFrame]) -> DataFrame:
    """Return the root `hash` and `height` of each `tree`."""
    roots = (
        level.filter("width = 1").select("tree", "hash", F.lit(height).alias("height"))
        for height, level in enumerate(levels)
    )
    return reduce(DataFrame.union, roots)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's `block` and its concatenated `left` and `right` sibling hashes."""
    window = "OVER (PARTITION BY tree, block ORDER BY position)"
    offsets = range(1, fanout)
    left = (f"if(slot >= {n}, lag(hash, {n}) {window}, '')" for n in reversed(offsets))
    right = (
        f"if(slot + {n} < run_length, lead(hash, {n}) {window}, '')" for n in offsets
    )
    return nodes.selectExpr(
        "*",
        f"position div {fanout * BLOCK_RUNS} AS block",
        f"position % {fanout} AS slot",
        f"least(width - position + position % {fanout}, {fanout}) AS run_length",
    ).selectExpr(
        *nodes.columns,
        "block",
        f"concat({', '.join(left)}) AS `left`",
        f"concat({', '.join(right)}) AS `right`",
    )


def _propagate_proofs(
    levels: list[DataFrame], roots: DataFrame, fanout: int
) -> DataFrame:
    """Return the leaves with their root hash as `top` and a `proof` ending in the root's proof."""
    # Match the run by range, not as a join key, so the join reuses the window's shuffle and sort.
    is_child = F.expr(
        f"tree = parent_tree AND block = run div {BLOCK_RUNS} "
        f"AND position - run * {fanout} BETWEEN 0 AND {fanout - 1}"
    )
    proof = F.expr(
        "if(width > 1, concat(array(struct(`left`, `right`)), proof), proof)"
    )
    node_proofs = None
    for height, level in reversed(list(enumerate(levels))):
        level_roots = roots.filter(F.col("height") == height)
        parents = level_roots.selectExpr(
            "tree AS parent_tree", "0L AS run", "hash AS top", "proof"
        )
        if node_proofs is not None:
            parents = parents.union(
                node_proofs.select("tree", "position", "top", "proof")
            )
        nodes = level if height else _with_siblings(level, fanout)
        node_proofs = nodes.join(parents.hint("merge"), is_child).withColumn(
            "proof", proof
        )
    return node_proofs


def _hash(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)
