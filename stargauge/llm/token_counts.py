"""Compute document lengths in flat, unindexed token files by scanning for the separator id.

Files of any size are split into blocks that are searched independently. A document can span many
blocks, so a prefix scan then gives each block the number of preceding separators and the position
of the last one.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargauge.llm import task_files
from stargauge.llm.arrays import build_list_array
from stargauge.llm.frames import Batches, map_batches
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import materialize

BLOCK_TOKENS = 2**22
# The prefix scan runs within sections of this many blocks and then across sections, so that no
# single task gets all the blocks of a very large file.
SECTION_BLOCKS = 256


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at `path`, which hold ids of NumPy type `dtype`.

    Each row has the `file`, the zero-based `doc_index` and `start` token offset within that file,
    and `n_tokens` excluding the separator. Two consecutive separators delimit an empty document.
    Tokens after a file's last separator form a document that is not `terminated`. Empty files and
    directories give no rows. A file that ends mid-token raises an error.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"the separator {separator} does not fit into {dtype}")
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    block_ids = F.expr(
        f"sequence(0, (length - 1) div {block_tokens * token_dtype.itemsize})"
    )
    blocks = files.select(
        F.col("path").alias("file"), "length", F.explode(block_ids).alias("block")
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(spark), "file", "block")
    find_ends = partial(_find_document_ends, separator, token_dtype, block_tokens)
    scanned_blocks = materialize(
        map_batches(
            repartitioned, find_ends, f"{blocks.schema.toDDL()}, ends array<long>"
        )
    )

    documents = _with_predecessors(scanned_blocks).select(
        "*", F.posexplode("ends").alias("place", "end")
    )
    start = F.coalesce(F.get("ends", F.col("place") - 1), "end_before", F.lit(-1)) + 1
    return documents.select(
        "file",
        (F.col("n_before") + F.col("place")).alias("doc_index"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") * token_dtype.itemsize < F.col("length")).alias("terminated"),
    )


def _find_document_ends(
    separator: int, kind: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    """Find document end offsets in each block: its separators, and an unterminated file's end."""
    block_bytes = block_tokens * kind.itemsize
    for batch in batches:
        for row_index, (file, length, block) in enumerate(
            zip(*batch.to_pydict().values())
        ):
            if length % kind.itemsize:
                raise ValueError(
                    f"{file} does not hold whole tokens of {kind.itemsize} bytes"
                )
            file_system, fs_path = task_files.resolve_filesystem(file)
            offset = block * block_bytes
            with file_system.open_input_file(fs_path) as source:
                raw = source.read_at(min(block_bytes, length - offset), offset)
            tokens = np.frombuffer(raw, kind)
            ends = np.flatnonzero(tokens == separator)
            if offset + block_bytes >= length and tokens[-1] != separator:
                ends = np.append(ends, len(tokens))
            end_offsets = build_list_array(block * block_tokens + ends, [0, len(ends)])
            yield batch.slice(row_index, 1).append_column("ends", end_offsets)


def _with_predecessors(blocks: DataFrame) -> DataFrame:
    """Add `n_before` and `end_before`: the count and last offset of ends in preceding blocks."""

    def aggregate_preceding(
        order_column: str, *partition_columns: str
    ) -> tuple[Column, Column]:
        ordered_window = Window.partitionBy(*partition_columns).orderBy(order_column)
        window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.sum("n").over(window)), F.max("last").over(window)

    block_stats = blocks.selectExpr(
        "*",
        f"block div {SECTION_BLOCKS} AS section",
        "size(ends) AS n",
        "array_max(ends) AS last",
    )
    sections = block_stats.groupBy("file", "section")
    section_stats = sections.agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    n_before_section, end_before_section = aggregate_preceding("section", "file")
    section_prefixes = section_stats.select(
        "file",
        "section",
        n_before_section.alias("n0"),
        end_before_section.alias("end0"),
    )
    n_in_section, end_in_section = aggregate_preceding("block", "file", "section")
    return block_stats.join(section_prefixes, ["file", "section"]).select(
        *blocks.columns,
        (F.col("n0") + n_in_section).alias("n_before"),
        F.greatest("end0", end_in_section).alias("end_before"),
    )
