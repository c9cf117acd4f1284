"""Spark helpers shared by the text operators: Arrow batching, sampling, row keys and joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.operators.lookup import Lookup, attach

# Vectorised text processing needs tens of times the batch size in memory. Spark's 64 MiB default
# would not fit alongside the JVM, so this limit applies unless the session sets its own.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# For corpus-sized shuffles, whose files should be deleted as soon as the job finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_LABELS = 1024
ROW_KEY = "row_key"

Batches = Iterator[pa.RecordBatch]


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_column = f"_{uuid.uuid4().hex}"
    # A one-row generator makes Spark evaluate the struct only once, however it is used downstream.
    with_struct = df.withColumn(temp_column, F.explode(F.array(struct_column)))
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def with_arrow_columns(
    df: DataFrame,
    values: Column,
    kernel: Callable[[pa.Array], pa.StructArray],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `kernel` to batches of `values`.

    Only `values` is sent to the Python workers.
    """
    return expand_struct(df, apply_arrow_udf(df.sparkSession, values, kernel, schema))


def apply_arrow_udf(
    spark: SparkSession,
    values: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `kernel` to size-limited batches of `values` and return a column of `return_type`."""

    @F.arrow_udf(return_type)
    def compute(batch: pa.Array) -> pa.Array:
        return kernel(batch)

    _set_default_batch_limit(spark)
    return compute(values)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` over size-limited batches."""
    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(func, schema)


def stratified_sample(
    df: DataFrame, label_column: str, max_rows: int, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Sample at most `max_rows` distinct rows, with an equal quota for each non-null label.

    Sampling is hash-based, so the result does not depend on row order or partitioning.
    Raise ValueError if there are more distinct labels than `max_labels` or `max_rows`.
    """
    labelled = df.filter(F.col(label_column).isNotNull())
    label_limit = min(max_labels, max_rows)
    strata = labelled.groupBy(label_column).count().take(label_limit + 1)
    if len(strata) > label_limit:
        raise ValueError(f"{label_column} has more than {label_limit} different values")
    if not strata:
        return labelled
    quota = max_rows // len(strata)
    fractions = F.create_map(
        *map(F.lit, chain(*((value, quota / n) for value, n in strata)))
    )
    normalized_hash = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    sampled = labelled.filter(
        normalized_hash <= fractions[F.col(label_column)]
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(label_column).orderBy(normalized_hash)
    )
    return (
        sampled.withColumn("_place", row_number)
        .filter(F.col("_place") <= quota)
        .drop("_place")
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids."""
    return F.concat_ws(":", F.col(id_column), F.xxhash64(text_column)).alias(ROW_KEY)


def join_by_row_key(docs: DataFrame, key: Column, lookup: Lookup) -> DataFrame:
    """Pack each document into a `doc` struct and left join `lookup` on the row key."""
    return attach(docs.select(key, F.struct("*").alias("doc")), lookup)


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
