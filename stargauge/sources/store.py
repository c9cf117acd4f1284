"""Versioned storage for job results: a directory of Parquet tables that are committed atomically.

Tables are always written to a new subdirectory. A numbered manifest, written last, commits them as
the current version, so an interrupted job leaves the previous version intact and readers never see
partial writes. A store supports one writer at a time and never deletes data.
"""

from __future__ import annotations

import bisect
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stargauge.functions import sql
from stargauge.session import run_concurrently
from stargauge.sources import files
from stargauge.sources.scratch import row_size_sql, write_table

logger = logging.getLogger(__name__)

MAX_PARTS = 16


class MissingResultError(LookupError):
    """Raised when a required version or table has not been committed to the store."""


class Part(NamedTuple):
    """One data directory of a table: its store-relative path, row count and in-memory size."""

    path: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class TableEntry:
    """Manifest metadata for a table: schema, parts (oldest first) and columns containing nulls."""

    schema: dict[str, Any]
    parts: list[Part]
    null_columns: list[str]

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> TableEntry:
        """Deserialize a manifest entry."""
        return cls(
            entry["schema"],
            [Part(*part) for part in entry["parts"]],
            entry["null_columns"],
        )

    @property
    def n_rows(self) -> int:
        """Total row count across all parts."""
        return sum(part.n_rows for part in self.parts)

    @property
    def n_bytes(self) -> int:
        """Total in-memory size in bytes."""
        return sum(part.n_bytes for part in self.parts)

    def __add__(self, other: TableEntry) -> TableEntry:
        parts = (
            self.parts + other.parts if other.n_rows or not self.parts else self.parts
        )
        return TableEntry(
            self.schema, parts, sorted({*self.null_columns, *other.null_columns})
        )


@dataclass
class Version:
    """A snapshot of the tables and small JSON metadata (`facts`) committed by one job."""

    spark: SparkSession
    folder: str
    id: str
    tables: dict[str, TableEntry] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def data_folder(self) -> str:
        """Directory containing the data written by this version's job."""
        return f"{self.folder}/data/{self.id}"

    def table(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        schema, paths = self._locate(name)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def partition(self, name: str, column: str, value: str) -> DataFrame:
        """Read one partition without listing the others. `value` must not need path escaping."""
        schema, paths = self._locate(name)
        partition_dirs = (f"{path}/{column}={value}" for path in paths)
        existing_dirs = [
            path for path in partition_dirs if files.exists(self.spark, path)
        ]
        return self.spark.read.schema(schema).parquet(*existing_dirs).drop(column)

    def _locate(self, name: str) -> tuple[StructType, list[str]]:
        if name not in self.tables:
            raise MissingResultError(f"{self.folder} holds no table {name!r}")
        entry = self.tables[name]
        paths = [f"{self.folder}/{part.path}" for part in entry.parts]
        return StructType.fromJson(entry.schema), paths


class DraftVersion(Version):
    """An uncommitted version, visible only to the job that is writing it."""

    def write(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to this version and return a DataFrame over the stored data."""
        part_path = f"data/{self.id}/{name}"
        stat_exprs = {
            "n_rows": "count(*)",
            "n_bytes": f"coalesce(sum({row_size_sql(frame.schema)}), 0)",
            "n_filled": sql.array(f"count(`{column}`)" for column in frame.columns),
        }
        stored_df, stats = write_table(
            frame, f"{self.folder}/{part_path}", stat_exprs, partition_by
        )
        n_rows, n_bytes, non_null_counts = stats.values()
        null_columns = [
            column for column, n in zip(frame.columns, non_null_counts) if n < n_rows
        ]
        schema = frame.schema.jsonValue()
        self.tables[name] = TableEntry(
            schema, [Part(part_path, n_rows, n_bytes)], null_columns
        )
        return stored_df

    def write_all(self, frames: Mapping[str, DataFrame]) -> None:
        """Write independent tables as concurrent Spark jobs."""
        run_concurrently(
            self.spark, (partial(self.write, name, frames[name]) for name in frames)
        )

    def append(
        self,
        name: str,
        frame: DataFrame,
        base_version: Version | None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append `frame` to a table from `base_version` and return only the new rows.

        If the table exceeds `MAX_PARTS`, the newest parts are compacted into one. `transform` is
        applied to every part written, including compacted ones, and may sort or aggregate the rows.
        """
        stored_df = self.write(name, transform(frame))
        if base_version and name in base_version.tables:
            self.tables[name] = base_version.tables[name] + self.tables[name]
        if len(self.tables[name].parts) > MAX_PARTS:
            self._compact(name, transform)
        return stored_df

    def _compact(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the newest parts into one.

        To limit write amplification, stop at an older part with more rows than all later parts
        combined.
        """
        entry = self.tables[name]
        row_counts = [part.n_rows for part in entry.parts]
        n_retained = MAX_PARTS - 1
        while n_retained and row_counts[n_retained - 1] <= sum(row_counts[n_retained:]):
            n_retained -= 1
        self.tables[name] = replace(entry, parts=entry.parts[n_retained:])
        self.write(f"{name}.compacted", transform(self.table(name)))
        retained_entry = replace(entry, parts=entry.parts[:n_retained])
        self.tables[name] = retained_entry + self.tables.pop(f"{name}.compacted")


@dataclass(frozen=True)
class Store:
    """A versioned table store. Readers see the latest committed version."""

    spark: SparkSession
    folder: str

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been committed."""
        number = self._latest_number()
        if number == 0:
            return None
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(number)))
        tables = {
            name: TableEntry.from_json(entry)
            for name, entry in manifest["tables"].items()
        }
        return Version(
            self.spark, self.folder, manifest["id"], tables, manifest["facts"]
        )

    def load(self) -> Version:
        """Return the current version, raising `MissingResultError` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingResultError(
                f"{self.folder} holds no finished result; run its job first"
            )
        return version

    @contextmanager
    def publish(self, **facts: Any) -> Iterator[DraftVersion]:
        """Yield an empty draft and commit it as the current version unless the block raises."""
        number = self._latest_number() + 1
        draft = DraftVersion(
            self.spark, self.folder, f"{number}-{uuid.uuid4().hex}", facts=facts
        )
        yield draft
        tables = {name: asdict(entry) for name, entry in sorted(draft.tables.items())}
        manifest = {"id": draft.id, "facts": draft.facts, "tables": tables}
        files.create_text(
            self.spark, self._manifest_path(number), json.dumps(manifest, indent=1)
        )

    def ensure(
        self, inputs: Mapping[str, Any], build: Callable[[DraftVersion], None]
    ) -> Version:
        """Return the current version if it matches `inputs`, else publish a new one via `build`."""
        current = self.latest()
        if current and current.facts.get("inputs") == json.loads(json.dumps(inputs)):
            logger.info("%s is up to date", self.folder)
            return current
        logger.info("computing %s", self.folder)
        with self.publish(inputs=inputs) as draft:
            build(draft)
        return self.load()

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search. Numbers are consecutive from 1."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.folder}/versions/{number:08d}.json"
