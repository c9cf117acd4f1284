"""Skew handling that spreads hot keys and large groups of duplicates across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.functions import sql
from stargauge.session import get_shuffle_partitions

SALT = "_salt"
N_SALTS_COLUMN = "_pieces"

# Hot keys are detected from a sample. Sampling only affects partitioning, never the results.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# Keep salt buckets much smaller than a partition, since several may hash to the same one.
SALTS_PER_PARTITION = 4

# Maximum number of rows that a task generates from one input row.
REPEAT_CHUNK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Values of `key` with more rows than an average shuffle partition, and their salt counts.

    There cannot be more hot keys than partitions, which bounds the broadcast size of `pieces`.
    """

    key: str
    pieces: DataFrame | None
    estimated_rows: float

    @classmethod
    def find(cls, df: DataFrame, key: str, n_partitions: int | None = None) -> HotKeys:
        """Detect hot keys in one pass over the key column. Streaming input yields no hot keys."""
        if df.isStreaming:
            return cls(key, None, math.inf)
        spark = df.sparkSession
        n_partitions = n_partitions or get_shuffle_partitions(spark)
        top_counts = (
            df.select(key)
            .sample(SAMPLE_FRACTION, seed=0)
            .rollup(key)
            .agg(F.count("*").alias("n"), F.grouping(key).alias("is_total"))
            .filter(F.col("n") > MIN_SAMPLED_ROWS)
            .orderBy(F.desc("is_total"), F.desc("n"))
            .take(n_partitions + 1)
        )
        n_sampled = top_counts[0].n if top_counts else MIN_SAMPLED_ROWS
        rows_per_partition = n_sampled / n_partitions
        hot_key_rows = [
            {
                key: row[key],
                N_SALTS_COLUMN: math.ceil(
                    SALTS_PER_PARTITION * row.n / rows_per_partition
                ),
            }
            for row in top_counts[1:]
            if row.n > rows_per_partition
        ]
        schema = (
            StructType()
            .add(key, df.schema[key].dataType)
            .add(N_SALTS_COLUMN, "integer")
        )
        salt_counts = (
            spark.createDataFrame(pa.Table.from_pylist(hot_key_rows), schema)
            if hot_key_rows
            else None
        )
        return cls(key, salt_counts, n_sampled / SAMPLE_FRACTION)

    @property
    def columns(self) -> list[str]:
        """The shuffle key columns for salted rows."""
        return [self.key] if self.pieces is None else [self.key, SALT]

    def is_hot(self) -> Column:
        """Return a never-null predicate that matches hot integer or string keys without a join."""
        values = (
            []
            if self.pieces is None
            else [row[self.key] for row in self.pieces.collect()]
        )
        in_hot_keys = F.expr(
            sql.is_in(self.key, (value for value in values if value is not None))
        )
        return (
            in_hot_keys | F.isnull(self.key)
            if None in values
            else in_hot_keys & F.isnotnull(self.key)
        )

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets.

        The salt is a hash of the row's IDs plus its input partition ID, which separates exact
        duplicates. Unlike a random salt, it is deterministic across task retries.
        """
        if self.pieces is None:
            return df
        id_hash = F.hash(
            F.lit(0), *(name for name in df.columns if name.endswith("_id"))
        )
        salt = F.zeroifnull(
            F.pmod(id_hash.cast("bigint") + F.spark_partition_id(), N_SALTS_COLUMN)
        ).cast("int")
        return self._with_pieces(df).withColumn(SALT, salt).drop(N_SALTS_COLUMN)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value, for joining with salted rows."""
        if self.pieces is None:
            return df
        salts = F.sequence(F.lit(0), F.coalesce(F.col(N_SALTS_COLUMN), F.lit(1)) - 1)
        return (
            self._with_pieces(df)
            .withColumn(SALT, F.explode(salts))
            .drop(N_SALTS_COLUMN)
        )

    def aggregate_wide(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate by this key when the output rows are much wider than the input rows.

        A non-hot key has about one row per task, so partial aggregation would only enlarge the
        shuffle. Those rows are repartitioned first, while hot keys keep map-side aggregation.
        """
        if self.pieces is None:
            return aggregate(df.repartition(self.key))
        with_salt_counts = self._with_pieces(df)
        non_hot_df = (
            with_salt_counts.filter(F.isnull(N_SALTS_COLUMN))
            .drop(N_SALTS_COLUMN)
            .repartition(self.key)
        )
        hot_df = with_salt_counts.filter(F.isnotnull(N_SALTS_COLUMN)).drop(
            N_SALTS_COLUMN
        )
        return aggregate(non_hot_df).unionByName(aggregate(hot_df))

    def _with_pieces(self, frame: DataFrame) -> DataFrame:
        salt_counts = F.broadcast(self.pieces.withColumnRenamed(self.key, "_hot"))
        return frame.join(
            salt_counts, F.col(self.key).eqNullSafe(F.col("_hot")), "left"
        ).drop("_hot")


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a materialized `skewed_df` with a lookup table of any size, salting any hot keys."""
    hot_keys = HotKeys.find(skewed_df, key)
    return (
        hot_keys.salt(skewed_df)
        .join(hot_keys.replicate(lookup_df), hot_keys.columns, how)
        .drop(SALT)
    )


def repeat_rows(df: DataFrame, count_col: str, index: str) -> DataFrame:
    """Repeat each row by its positive count in `count_col`, numbering the copies from 1.

    Large counts are first split into chunks and repartitioned across all tasks.
    """
    count = F.col(count_col)
    single_chunk_df = df.filter(count <= REPEAT_CHUNK).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    multi_chunk_df = (
        df.filter(count > REPEAT_CHUNK)
        .withColumn(
            "_block", F.explode(F.sequence(F.lit(1), count, F.lit(REPEAT_CHUNK**2)))
        )
        .withColumn("_first", F.explode(_build_sequence("_block", count, REPEAT_CHUNK)))
        .drop("_block")
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    chunks = single_chunk_df.unionByName(multi_chunk_df)
    return chunks.withColumn(
        index, F.explode(_build_sequence("_first", count, 1))
    ).drop("_first", count_col)


def _build_sequence(start: str, end: Column, step: int) -> Column:
    last = F.least(F.col(start) + (REPEAT_CHUNK * step - 1), end)
    return F.sequence(F.col(start), last, F.lit(step).cast("bigint"))
