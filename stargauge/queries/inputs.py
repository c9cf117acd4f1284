"""Load and prepare the tables in a data directory as job inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stargauge.models.additive import AdditiveModel, load_model, save_models
from stargauge.models.effects import full_model
from stargauge.models.fitting import fit_model
from stargauge.operators.lookup import Lookup
from stargauge.operators.merge import merge_feed
from stargauge.operators.prepare import (
    TrainingSet,
    movie_catalogue,
    valid_ratings,
    with_movie_features,
)
from stargauge.plans.sets import RatingSets
from stargauge.session import synchronized_cache
from stargauge.sources import files
from stargauge.sources.archive import write_lines
from stargauge.sources.scratch import new_scratch_path
from stargauge.sources.store import DraftVersion, Store, Version
from stargauge.sources.tables import read_table, stream_table, table_path

# Source table for each split.
SET_TABLES = {
    "train": "ratings",
    "test": "probe_ratings",
    "validation": "audit_ratings",
}
# Archive subdirectory that each table of raw lines is unpacked into.
ARCHIVE_FOLDERS = {"rating_lines": "ratings", "movie_lines": "movies"}


class JobInputs:
    """Access to a job's input tables and output directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        """The requested output directory, or a new scratch directory by default."""
        return self._output_dir or new_scratch_path(self.spark, "output")

    @cached_property
    def catalogue(self) -> Lookup:
        """A lookup of each movie's genres and release year."""
        return movie_catalogue(self.table("movies"), "genres")

    def store(self, name: str) -> Store:
        """Return the named store under the output directory."""
        return Store(self.spark, f"{self.output_dir}/{name}")

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_table(self.spark, self.data_dir, name)

    def valid(self, split: str = "train") -> DataFrame:
        """Return the valid ratings of a split."""
        return valid_ratings(self.table(SET_TABLES[split]))

    def prepared(self, split: str = "train", reused: bool = True) -> DataFrame:
        """Return the valid ratings of a split with `genres` and `age_rating` added."""
        return with_movie_features(self.valid(split), self.catalogue, reused=reused)

    def training(self) -> TrainingSet:
        """Return the train set ready for fitting."""
        return TrainingSet.of(self.valid(), self.catalogue)

    def sets(self) -> RatingSets:
        """Return the three rating logs as a study's splits, read in place without copying."""

        def get_split_fingerprint(split: str) -> str:
            return self.fingerprint("movies", SET_TABLES[split])

        return RatingSets(
            *map(
                synchronized_cache,
                (get_split_fingerprint, self.prepared, self.training),
            )
        )

    def merged_ratings(self) -> DataFrame:
        """Upsert the train set and feed into the stored latest ratings and return the result."""
        initial_snapshot = self.valid(), self.fingerprint("ratings")
        feed = valid_ratings(self.table("rating_feed"))
        return merge_feed(self.store("ratings"), *initial_snapshot, feed)

    def final_model(self) -> AdditiveModel:
        """Fit the study's final model on the train set."""
        return fit_model(self.training(), full_model())

    def stored_model(self, refit: bool = False) -> AdditiveModel:
        """Load the stored model, first fitting and saving the final model if missing or `refit`."""
        store = self.store("model")
        if refit or store.latest() is None:
            with store.publish() as draft:
                save_models(draft, model=self.final_model())
        return load_model(store.load())

    def unpack_archive(self, *tables: str) -> Version:
        """Convert an archive delivered as tables of raw lines back into text files.

        The files are in the returned version's `data_folder`. They are written once per delivery,
        so a resumed job reads the same files.
        """

        def unpack(draft: DraftVersion) -> None:
            for name in tables:
                write_lines(
                    self.table(name), f"{draft.data_folder}/{ARCHIVE_FOLDERS[name]}"
                )

        return self.store("archive").ensure(
            {"tables": self.fingerprint(*tables)}, unpack
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a digest that changes whenever any file in the given tables changes."""
        return files.fingerprint(
            self.spark, *(table_path(self.data_dir, name) for name in tables)
        )
