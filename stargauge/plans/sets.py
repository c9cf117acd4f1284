"""The train, test and validation sets used as input to a study's stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stargauge.operators.prepare import TrainingData
from stargauge.sources.store import DraftVersion, Version

SETS_TABLE = "sets"


@dataclass(frozen=True, eq=False)
class RatingSets:
    """Accessors for a study's splits.

    Given a split name, `load` returns its prepared ratings and `id` returns a fingerprint that
    changes whenever they may have changed. `training` returns the train set ready for fitting.
    """

    id: Callable[[str], str]
    load: Callable[[str], DataFrame]
    training: Callable[[], TrainingData]

    def ids(self, *splits: str) -> dict[str, str]:
        """Return the fingerprints of the given splits, keyed by name."""
        return {split: self.id(split) for split in splits}


def save_sets(draft: DraftVersion, ratings: DataFrame) -> None:
    """Write prepared ratings partitioned by `split`."""
    draft.write(SETS_TABLE, ratings, partition_by=["split"])


def load_sets(version: Version) -> RatingSets:
    """Return the splits stored in a version. Loading a split reads only its own partition."""
    load_split = partial(version.partition, SETS_TABLE, "split")
    return RatingSets(lambda _: version.id, load_split, partial(load_split, "train"))
