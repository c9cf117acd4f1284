"""Bootstrap confidence intervals for the RMSE of two models and the difference between them.

Rows are randomly assigned to a fixed number of buckets, and the buckets are resampled. Buckets of
independent rows are i.i.d., so this estimates the same interval as resampling rows, but reads each
row once instead of once per resample. On small datasets, nearly every row gets its own bucket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.records import one_row_each
from stargauge.operators.splits import DEFAULT_SEED, TOKEN, with_row_tokens
from stargauge.sources.scratch import materialize_observing
from stargauge.sources.tables import RATING_COLUMNS

N_BUCKETS = 2048
N_RESAMPLES = 2000


def bootstrap_errors(
    scored: DataFrame,
    predictions: Mapping[str, Column],
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exact `estimate` and a percentile interval per `measure`: the RMSE of each of two
    named predictions, and 'gap', the second minus the first. Both models use the same resamples.
    """
    (first_name, first_pred), (second_name, second_pred) = predictions.items()
    squared_errors = scored.select(
        *RATING_COLUMNS,
        F.pow(first_pred - F.col("rating"), 2).alias("first"),
        F.pow(second_pred - F.col("rating"), 2).alias("second"),
    )
    buckets = (
        with_row_tokens(squared_errors, RATING_COLUMNS)
        .groupBy(
            F.expr(f"pmod(xxhash64({seed}, {TOKEN}), {N_BUCKETS})").alias("bucket")
        )
        .agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in ("first", "second")),
        )
    )
    indexed = buckets.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (unit, sums)"
    )
    units, metrics = materialize_observing(
        indexed.select("unit", "sums.*"), n_units="count(*)"
    )
    n_units = max(metrics["n_units"], 1)

    # Resample 0 includes every bucket once, which gives the exact point estimates.
    draws = scored.sparkSession.range((N_RESAMPLES + 1) * n_units).selectExpr(
        f"id DIV {n_units} AS resample",
        f"if(id < {n_units}, id, pmod(xxhash64({seed}, id), {n_units})) AS unit",
    )
    first_rmse, second_rmse = (
        F.sqrt(F.sum(name) / F.sum("n")) for name in ("first", "second")
    )
    values = {
        first_name: first_rmse,
        second_name: second_rmse,
        "gap": second_rmse - first_rmse,
    }
    measures = (
        {"measure": F.lit(name), "value": value} for name, value in values.items()
    )
    resamples = draws.join(F.broadcast(units), "unit", "left").groupBy("resample")
    errors = resamples.agg(one_row_each(measures))

    resampled = F.when(F.col("resample") > 0, F.col("value"))
    tail_prob = (1 - confidence) / 2
    return errors.groupBy("measure").agg(
        F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("estimate"),
        F.percentile(resampled, tail_prob).alias("ci_low"),
        F.percentile(resampled, 1 - tail_prob).alias("ci_high"),
    )
