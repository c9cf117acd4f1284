"""A fitted additive model: a global mean and one lookup table per effect."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.operators.lookup import Lookup, attach, can_broadcast
from stargauge.operators.prepare import attach_with_features
from stargauge.session import use_default_settings
from stargauge.sources.scratch import COMPRESSION_SETTINGS
from stargauge.sources.store import DraftVersion, MissingResultError, Version

# Effect labels used in coefficient tables, by join key.
EFFECT_LABELS = {
    "movie_id": "movie",
    "user_id": "user",
    "age_rating": "age",
    "genres": "genres",
}


@dataclass(frozen=True)
class Term:
    """One fitted effect. Its table has the key, the rating count `n` and the estimate in `name`."""

    name: str
    lam: float
    table: Lookup


@dataclass(frozen=True)
class AdditiveModel:
    """Predicts the training mean plus one effect per term. `mean` is None without any ratings."""

    mean: float | None
    n_ratings: int
    terms: tuple[Term, ...]

    def table(self, name: str) -> DataFrame:
        """Return the lookup table for the term called `name`."""
        return {term.name: term.table.frame for term in self.terms}[name]

    def predict(
        self, df: DataFrame, *extra_lookups: Lookup, missing_as_zero: bool = False
    ) -> DataFrame:
        """Add each effect (null for unseen keys) and `pred`, the unclamped sum of mean and effects.

        A missing effect makes `pred` null, unless `missing_as_zero` is set. Any `extra_lookups` are
        joined along with the effects, sharing their shuffles.
        """
        pred = _sum_terms(sql.literal(self.mean), self.terms, missing_as_zero)
        return attach(df, *_get_term_lookups(self.terms), *extra_lookups).withColumn(
            "pred", pred
        )

    def predict_raw(
        self,
        df: DataFrame,
        catalogue: Lookup,
        time_column: str = "rated_at",
        missing_as_zero: bool = False,
    ) -> DataFrame:
        """Like `predict`, but first add each movie's genres and its age as of `time_column`.

        `n_missing` counts a row's missing effects. If a join needs a shuffle on another key, such
        as the user, all other effects are summed first so movie features need not be shuffled.
        """
        spark = df.sparkSession
        other_keys = set(df.columns) - {catalogue.key}
        large_terms = (
            term for term in self.terms if not can_broadcast(spark, term.table.n_bytes)
        )
        deferred_terms = [term for term in large_terms if term.table.key in other_keys]
        initial_terms = [term for term in self.terms if term not in deferred_terms]
        partial_predictions = (
            attach_with_features(
                df, catalogue, *_get_term_lookups(initial_terms), at=time_column
            )
            .withColumn(
                "pred",
                _sum_terms(sql.literal(self.mean), initial_terms, missing_as_zero),
            )
            .withColumn("n_missing", _count_missing(initial_terms))
        )
        return (
            attach(
                partial_predictions, *_get_term_lookups(deferred_terms), keys_from=df
            )
            .withColumn("pred", _sum_terms("pred", deferred_terms, missing_as_zero))
            .withColumn(
                "n_missing", F.col("n_missing") + _count_missing(deferred_terms)
            )
        )

    def predict_known(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but drop rows with any missing effect."""
        return self.predict(df).filter("pred IS NOT NULL")

    def coefficients(
        self, level: str = "level", level_type: str = "string"
    ) -> DataFrame:
        """Union all terms into a table of `effect`, the key in `level`, `n` and `estimate`."""
        tables = (
            term.table.frame.select(
                F.lit(EFFECT_LABELS.get(term.table.key, term.table.key)).alias(
                    "effect"
                ),
                F.col(term.table.key).cast(level_type).alias(level),
                "n",
                F.col(term.name).alias("estimate"),
            )
            for term in self.terms
        )
        return reduce(DataFrame.unionByName, tables)


def _get_term_lookups(terms: Iterable[Term]) -> list[Lookup]:
    return [term.table.narrow(term.name) for term in terms]


def _sum_terms(base_sql: str, terms: Iterable[Term], missing_as_zero: bool) -> Column:
    template = "coalesce({}, 0D)" if missing_as_zero else "{}"
    return F.expr(
        " + ".join([base_sql, *(template.format(term.name) for term in terms)])
    )


def _count_missing(terms: Iterable[Term]) -> Column:
    return sum((F.isnull(term.name).cast("int") for term in terms), F.lit(0))


def save_models(draft: DraftVersion, **models: AdditiveModel) -> None:
    """Write models to a store's draft version, each under its name."""
    tables = {}
    for name, model in models.items():
        terms = [
            {"name": t.name, "key": t.table.key, "lam": t.lam} for t in model.terms
        ]
        draft.facts[name] = {
            "mean": model.mean,
            "n_ratings": model.n_ratings,
            "terms": terms,
        }
        tables.update({f"{name}.{term.name}": term.table.frame for term in model.terms})
    with use_default_settings(draft.spark, COMPRESSION_SETTINGS):
        draft.write_all(tables)


def load_model(version: Version, name: str = "model") -> AdditiveModel:
    """Load a saved model without reading training data or triggering a Spark job."""
    if name not in version.facts:
        raise MissingResultError(f"{version.folder} holds no model {name!r}")
    metadata, terms = version.facts[name], []
    for term in metadata["terms"]:
        table = Lookup.stored(version, f"{name}.{term['name']}", term["key"])
        terms.append(Term(term["name"], term["lam"], table))
    return AdditiveModel(metadata["mean"], metadata["n_ratings"], tuple(terms))
