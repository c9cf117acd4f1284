"""Per-stage input, shuffle and output row counts, collected from Spark's event log."""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stargauge.session import use_default_settings
from stargauge.sources.scratch import CHECKPOINT_DIR_KEY

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass
class Stage:
    """Row totals for a stage, plus the per-task maximum shuffle read and operator output."""

    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_received: int = 0
    most_rows_made: int = 0


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the session's intermediate tables."""
    return set(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).glob("*/table-*"))


def get_shuffled_columns(df: DataFrame, partition_key: str) -> set[str]:
    """Return the input columns of the planned shuffles that hash-partition by `partition_key`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(
        rf"Exchange\nInput(.*)\nArguments: hashpartitioning\({partition_key}#", plan
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def capture_stages(
    spark: SparkSession, folder: Path, spread: bool = False
) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block.

    `spread` disables AQE partition coalescing, so rows are distributed as they are at full scale.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = f"events-{uuid.uuid4().hex}"
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    captured_stages = []
    stages_by_id = defaultdict(Stage)
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        with use_default_settings(spark, NO_COALESCE_SETTINGS if spread else {}):
            yield captured_stages
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            stage = stages_by_id[event["Stage ID"]]
            stage.rows_read += metrics["Input Metrics"]["Records Read"]
            stage.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stage.rows_written += metrics["Output Metrics"]["Records Written"]
            shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            stage.most_rows_received = max(stage.most_rows_received, shuffle_rows_read)
            counters = event["Task Info"]["Accumulables"]
            output_counts = (
                int(c["Update"])
                for c in counters
                if c.get("Name") == "number of output rows"
            )
            stage.most_rows_made = max([stage.most_rows_made, *output_counts])
    captured_stages += stages_by_id.values()
