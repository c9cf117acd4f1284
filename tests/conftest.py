"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.operators.lookup import BROADCAST_SETTING
from stargauge.session import build_session
from stargauge.sources.scratch import CHECKPOINT_DIR_KEY
from tests.odd_data import make_edge_case_tables
from tests.support import write_data_folder


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "exhaustive: every job on every kind of input; slow"
    )
    config.option.markexpr = config.option.markexpr or "not exhaustive"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Iterable[tuple], str], DataFrame]:
    """Return a DataFrame factory that uses Arrow to avoid the Python workers a list would need."""

    def create_df(rows: Iterable[tuple], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to simulate full-scale lookups that are too large to broadcast."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with the edge-case tables but no valid training ratings."""
    tables = make_edge_case_tables() | {"ratings": [(1, 1, None, 0)]}
    return write_data_folder(tmp_path_factory.mktemp("untrained"), tables)
