"""Base classes for streaming jobs: checkpoint and output directory layout, and query execution."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stargauge.session import use_default_settings
from stargauge.sources import files
from stargauge.sources.store import Store

# Duplicate messages can arrive at any time, so deduplication state is unbounded. Unless the session
# overrides these settings, keep it in RocksDB rather than on the heap and checkpoint only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A stream cannot be sampled for hot keys, so rely on AQE to handle skewed joins in each batch.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


class StreamingJob(ABC):
    """Base class for a streaming query that writes to an output directory.

    State and batch IDs are only valid for the output they produced, so a job rejects output that
    was written with a different checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"
        self.output = f"{folder}/output"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's incremental, possibly stateful, transformations."""
        return stream_df

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed to `DataStreamWriter.trigger`."""
        self.claim_output()
        writer = self.writer(self.transform(stream_df)).option(
            "checkpointLocation", self.checkpoint
        )
        with use_default_settings(self.spark, STATE_SETTINGS | SKEW_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result, which may be empty."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def claim_output(self) -> None:
        """Record the checkpoint's query ID in the output, or verify it matches the recorded ID."""
        paths = f"{self.checkpoint}/metadata", f"{self.output}/stream.json"
        query_id, recorded_id = (
            (
                files.read_text(self.spark, path)
                if files.exists(self.spark, path)
                else None
            )
            for path in paths
        )
        if query_id and not recorded_id:
            files.create_text(self.spark, paths[1], query_id)
        elif query_id != recorded_id or (
            not query_id and Store(self.spark, self.output).latest()
        ):
            raise RuntimeError(f"{self.output} was written under another checkpoint")


class MergingJob(StreamingJob):
    """A streaming job that updates the tables of a store via `foreachBatch`.

    Spark may replay the last batch after a restart, so `write_batch` must be idempotent.
    """

    output_mode = "append"

    @property
    def store(self) -> Store:
        """The store that holds the job's output tables."""
        return Store(self.spark, self.output)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.claim_output()
            self.write_batch(batch_df, batch_id)

        return df.writeStream.outputMode(self.output_mode).foreachBatch(process_batch)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        self.start(stream_df, availableNow=True).awaitTermination()
        if self.store.latest() is None:
            self.write_batch(
                self.spark.createDataFrame([], self.transform(stream_df).schema), -1
            )
        return self.read()


class AppendingJob(StreamingJob):
    """A streaming job that appends to Spark's Parquet file sink with exactly-once semantics."""

    partition_columns: tuple[str, ...] = ()

    @property
    def table_path(self) -> str:
        """Path of the output Parquet table, which any Spark application can read."""
        return f"{self.output}/rows"

    def writer(self, df: DataFrame) -> DataStreamWriter:
        # Save the schema, since it cannot be inferred from Parquet until the first row is written.
        if not files.exists(self.spark, f"{self.output}/schema.json"):
            files.create_text(
                self.spark, f"{self.output}/schema.json", df.schema.json()
            )
        writer = df.writeStream.format("parquet").option("path", self.table_path)
        return writer.partitionBy(*self.partition_columns)

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        query = super().start(stream_df, **trigger)
        super().claim_output()
        return query

    def read(self) -> DataFrame:
        schema = json.loads(files.read_text(self.spark, f"{self.output}/schema.json"))
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            self.table_path
        )

    def claim_output(self) -> None:
        """Also verify that checkpoint and sink batch IDs agree; the sink silently skips seen IDs."""
        super().claim_output()
        logs = f"{self.checkpoint}/commits", f"{self.table_path}/_spark_metadata"
        committed, written, planned = map(
            self._last_batch, (*logs, f"{self.checkpoint}/offsets")
        )
        if not committed <= written <= planned:
            raise RuntimeError(f"{self.checkpoint} is older or newer than its output")

    def _last_batch(self, log_dir: str) -> int:
        stems = (
            name.partition(".")[0] for name in files.list_names(self.spark, log_dir)
        )
        return max((int(stem) for stem in stems if stem.isdigit()), default=-1)
