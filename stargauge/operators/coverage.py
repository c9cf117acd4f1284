"""Check whether the keys of holdout rows appear in the training set.

Keys are checked independently and need not appear in the same row. Key comparison is null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.lookup import Lookup, aggregate_by_each, attach, can_broadcast

ID_KEYS = ("movie_id", "user_id")
MODEL_KEYS = (*ID_KEYS, "age_rating")


def flag_unseen(
    rows: DataFrame, train: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """For each `key: flag`, add a column that is true if the row's key is missing from `train`."""
    seen_keys = aggregate_by_each(
        train, {key: {flag: "false"} for key, flag in flags.items()}
    )
    flagged = attach(rows, *seen_keys.lookups.values())
    return flagged.select(
        *rows.columns, *(F.isnull(flag).alias(flag) for flag in flags.values())
    )


def filter_seen_rows(
    rows: DataFrame, train: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the rows whose keys all appear in `train`, preserving duplicates."""
    flags = {key: f"_unseen_{key}" for key in keys}
    flagged = flag_unseen(rows, train, flags)
    return flagged.filter(f"NOT ({' OR '.join(flags.values())})").drop(*flags.values())


def filter_unseen_rows(
    rows: DataFrame, train: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Return the rows `filter_seen_rows` drops, with unseen-key flags, preserving duplicates."""
    return flag_unseen(rows, train, flags).filter(" OR ".join(flags.values()))


def flag_holdout_coverage(
    rows: DataFrame, is_holdout: str, keys: Sequence[str]
) -> DataFrame:
    """Return the holdout rows, with `covered` true if each of their keys appears in a training row.

    Only keys that appear exclusively in the holdout are joined. They are few and never hot keys.
    """
    return _with_covered(
        rows.filter(is_holdout), _find_holdout_only_keys(rows, is_holdout, keys)
    )


def flag_all_coverage(
    rows: DataFrame, is_holdout: str, keys: Sequence[str]
) -> DataFrame:
    """Like `flag_holdout_coverage`, but also return the training rows, which are always covered.

    A single scan suffices if the lookups can be broadcast. Otherwise the training rows are handled
    separately to bypass the shuffles.
    """
    holdout_only_keys = _find_holdout_only_keys(rows, is_holdout, keys)
    if all(
        can_broadcast(rows.sparkSession, lookup.n_bytes) for lookup in holdout_only_keys
    ):
        return _with_covered(rows, holdout_only_keys)
    train = rows.filter(f"NOT {is_holdout}").withColumn("covered", F.lit(True))
    return train.unionByName(_with_covered(rows.filter(is_holdout), holdout_only_keys))


def _find_holdout_only_keys(
    rows: DataFrame, is_holdout: str, keys: Sequence[str]
) -> list[Lookup]:
    aggregates = {key: {f"_exhausted_{key}": f"bool_and({is_holdout})"} for key in keys}
    return list(
        aggregate_by_each(
            rows, aggregates, having=f"_exhausted_{keys[0]}"
        ).lookups.values()
    )


def _with_covered(rows: DataFrame, holdout_only_keys: Sequence[Lookup]) -> DataFrame:
    is_covered = F.coalesce(
        *(f"_exhausted_{lookup.key}" for lookup in holdout_only_keys)
    ).isNull()
    return attach(rows, *holdout_only_keys).select(
        *rows.columns, is_covered.alias("covered")
    )
