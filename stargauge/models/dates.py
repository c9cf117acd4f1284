"""Fit and evaluate a smoothed rating-date effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.calendar import round_time
from stargauge.models.effects import MOVIE, USER, Effect
from stargauge.models.evaluation import Candidate, error_table
from stargauge.models.fitting import fit_effects
from stargauge.models.totals import Fit
from stargauge.operators.coverage import MODEL_KEYS
from stargauge.operators.lookup import Lookup
from stargauge.operators.smoothing import loess_smooth

DATE = Effect("bd_raw", "start", after=(MOVIE, USER))


def fit_date_effect(ratings: DataFrame, unit: str = "month") -> DataFrame:
    """Fit the date effect, with rating times rounded to the nearest `unit` boundary.

    Returns the count `n`, mean residual `bd_raw` and smoothed effect `bd` per `<unit>_start`.
    """
    fit = fit_effects(_with_date_bucket(ratings, unit), [DATE])
    return _smooth_date_effect(fit).withColumnRenamed(DATE.key, f"{unit}_start")


def evaluate_date_effect(
    train: DataFrame, test: DataFrame, unit: str = "month"
) -> DataFrame:
    """Compare the plain movie and user model's test error without ('MU') and with ('MUD') dates.

    Both are evaluated on ratings whose movie, user and age occur in `train` and whose date has a
    fitted effect.
    """
    fit = fit_effects(_with_date_bucket(train, unit), [DATE], MODEL_KEYS)
    date_lookup = Lookup.materialize(
        _smooth_date_effect(fit).select(DATE.key, "bd"), DATE.key
    )
    baseline = fit.prediction(DATE.after)
    seen_in_train = fit.seen(*MODEL_KEYS)
    candidates = [
        Candidate({"method": method}, prediction, "bd IS NOT NULL", seen_in_train)
        for method, prediction in {"MU": baseline, "MUD": f"{baseline} + bd"}.items()
    ]
    return error_table(
        fit.attach_to(_with_date_bucket(test, unit), date_lookup), candidates
    ).drop("n_unscored")


def _with_date_bucket(ratings: DataFrame, unit: str) -> DataFrame:
    return ratings.withColumn(DATE.key, round_time(F.col("rated_at"), unit))


def _smooth_date_effect(fit: Fit) -> DataFrame:
    smoothed = loess_smooth(fit.table(DATE), DATE.key, DATE.name)
    return smoothed.drop("se").withColumnRenamed("smooth", "bd")
