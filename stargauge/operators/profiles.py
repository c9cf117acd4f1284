"""Data profiling and quality checks for rating datasets, to review before training."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.functions.calendar import utc_year
from stargauge.functions.records import one_row_each
from stargauge.functions.stats import is_valid_rating
from stargauge.functions.text import distinct_tags
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.prepare import age_at, union_sets, is_valid
from stargauge.sources.scratch import materialize, materialize_observing
from stargauge.sources.tables import RATING_COLUMNS

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Number of IDs a frequent-items sketch tracks per requested result.
TRACKED_PER_RESULT = 10
MERGE_GROUPS = 512


def describe_sets(
    datasets: Mapping[str, DataFrame],
    catalogue: Lookup,
    unions: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute exact counts and rating statistics for each dataset and each of the named `unions`.

    Each user, movie and genre combination is reduced to a bitmask of the datasets it occurs in, so
    overlapping unions need no extra pass.
    """
    bits = {name: 1 << index for index, name in enumerate(datasets)}
    masks = bits | {
        name: sum(bits[member] for member in set(unions[name])) for name in unions
    }
    ratings_df = union_sets({bits[name]: datasets[name] for name in datasets}, "mask")

    def aggregate_masks(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.bit_or("mask").alias("mask"))

    def count_by_mask(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("mask").agg(F.count("*").alias(alias))

    movie_masks_df = materialize(aggregate_masks(ratings_df, "movie_id"))
    genre_masks_df = aggregate_masks(
        attach(movie_masks_df, catalogue).filter("genres IS NOT NULL"), "genres"
    )
    rating_stats_df = ratings_df.groupBy("mask").agg(
        F.count("*").alias("n_ratings"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
        F.sum("rating").alias("total"),
    )
    count_dfs = [
        count_by_mask(aggregate_masks(ratings_df, "user_id"), "n_users"),
        count_by_mask(movie_masks_df, "n_movies"),
        count_by_mask(genre_masks_df, "n_genre_mixes"),
    ]
    mask_stats_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        count_dfs,
        rating_stats_df,
    )

    def build_profile(name: str) -> dict[str, Column]:
        def filter_aggregate(aggregate: str) -> Column:
            return F.expr(f"{aggregate} FILTER (WHERE mask & {masks[name]} != 0)")

        count_columns = ("n_ratings", "n_users", "n_movies", "n_genre_mixes")
        return {
            "split": F.lit(name),
            **{
                column: F.zeroifnull(filter_aggregate(f"sum({column})"))
                for column in count_columns
            },
            "min_rating": filter_aggregate("min(low)"),
            "max_rating": filter_aggregate("max(high)"),
            "mean_rating": filter_aggregate("sum(total)")
            / filter_aggregate("sum(n_ratings)"),
        }

    return mask_stats_df.agg(one_row_each(map(build_profile, masks)))


def compare_distributions(
    datasets: Mapping[str, DataFrame], baseline: str
) -> DataFrame:
    """Return each dataset's count, share and gap to `baseline` per rating value seen in any."""
    count_columns = {name: f"n_{index}" for index, name in enumerate(datasets)}
    counts_df, totals = materialize_observing(
        union_sets(datasets)
        .groupBy("rating")
        .agg(
            *(
                F.count_if(F.col("split") == name).alias(column)
                for name, column in count_columns.items()
            )
        ),
        **{column: f"sum({column})" for column in count_columns.values()},
    )

    def compute_share(name: str) -> Column:
        return F.try_divide(
            count_columns[name], F.lit(totals[count_columns[name]] or 0)
        )

    records = (
        {
            "split": F.lit(name),
            "rating": F.col("rating"),
            "n": F.col(count_columns[name]),
            "share": compute_share(name),
            "share_gap": compute_share(name) - compute_share(baseline),
        }
        for name in datasets
    )
    return counts_df.select(one_row_each(records))


def count_issues(logs: Mapping[str, DataFrame], catalogue: Lookup) -> DataFrame:
    """Count the checked and failing rows for each raw log and data quality check.

    Missing and off-scale values are counted over all rows; other checks use only valid rows.
    """
    year_lookup = catalogue.narrow("coalesce(release_year, 0) AS listed_year")
    return union_sets(
        {name: _count_log_issues(log_df, year_lookup) for name, log_df in logs.items()},
        "source",
    )


def _count_log_issues(log_df: DataFrame, year_lookup: Lookup) -> DataFrame:
    rating = F.col("rating")
    rated_at = F.col("rated_at")
    year = F.col("listed_year")
    all_row_checks = {
        "missing_rating": rating.isNull(),
        "off_scale": ~is_valid_rating(rating),
        "missing_time": rated_at.isNull(),
    }
    valid_row_checks = {
        "unknown_movie": year.isNull(),
        "no_release_year": year == 0,
        "before_release": age_at(rated_at, year) < 0,
    }
    valid = is_valid()
    issue_counts_df = attach(log_df, year_lookup).agg(
        F.count("*").alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        *(
            F.count_if(condition).alias(issue)
            for issue, condition in all_row_checks.items()
        ),
        *(
            F.count_if(valid & condition).alias(issue)
            for issue, condition in valid_row_checks.items()
        ),
    )
    row_counts_df = (
        log_df.filter(valid).groupBy(*RATING_COLUMNS).agg(F.count("*").alias("n"))
    )
    duplicate_counts_df = row_counts_df.agg(
        (F.sum("n") - F.count("*")).alias("repeated_row"),
        (F.sum("n") - F.count_distinct("user_id", "movie_id")).alias("repeated_pair"),
    )
    records = (
        {
            "issue": F.lit(issue),
            "n_checked": F.max("n_rows" if issue in all_row_checks else "n_valid"),
            "n_found": F.zeroifnull(F.max(issue)),
        }
        for issue in (*all_row_checks, *valid_row_checks, *duplicate_counts_df.columns)
    )
    return issue_counts_df.unionByName(
        duplicate_counts_df, allowMissingColumns=True
    ).agg(one_row_each(records))


def estimate_audiences(ratings_df: DataFrame) -> DataFrame:
    """Count ratings and approximate distinct users and movies per genre tag and year, with per-tag
    totals reported under a null year.

    Sketches are built per genre combination and then merged, to avoid exploding ratings by tag.
    """
    sketches_df = ratings_df.groupBy(
        "genres", utc_year(F.col("rated_at")).alias("rating_year")
    ).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"),
    )
    return (
        sketches_df.withColumn("tag", F.explode(distinct_tags(F.col("genres"))))
        .groupingSets([["tag", "rating_year"], ["tag"]], "tag", "rating_year")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("approx_movies"),
        )
    )


def find_dominant_keys(
    ratings_df: DataFrame, id_columns: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """Find the IDs that account for at least `min_share` of the rows, per `kind: ID column` entry.

    A fixed-size frequent-items sketch selects candidates and a second scan counts only those,
    so the long tail of IDs is never shuffled.
    """
    candidates = _most_frequent(
        ratings_df, list(id_columns.values()), math.ceil(2 / min_share)
    )
    keys = [
        {
            "kind": F.lit(kind),
            "id": F.when(F.expr(sql.is_in(column, ids)), F.col(column)),
        }
        for (kind, column), ids in zip_longest(
            id_columns.items(), candidates, fillvalue=()
        )
    ]
    # Non-candidate IDs are grouped under null, so each kind's counts sum to the total row count.
    counts_df, metrics = materialize_observing(
        ratings_df.select(one_row_each(keys))
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n")),
        n_total=f"coalesce(sum(n), 0) DIV {len(id_columns)}",
    )
    n_total = F.lit(metrics["n_total"]).cast("bigint")
    dominant_df = counts_df.filter(
        F.isnotnull("id") & (F.try_divide("n", n_total) >= min_share)
    )
    return dominant_df.select(
        "kind", "id", F.col("n").alias("approx_n"), n_total.alias("n_total")
    )


def _most_frequent(df: DataFrame, columns: list[str], n: int) -> list[list[int]]:
    """Estimate each column's `n` most frequent IDs, merging per-task sketches in two stages."""
    max_tracked = TRACKED_PER_RESULT * n
    sketches_df = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
            for name in columns
        )
    )
    merged_sketches = (
        f"approx_top_k_combine({name}, {max_tracked})" for name in columns
    )
    top_k_exprs = (
        F.expr(f"approx_top_k_estimate({sketch}, {n}).item")
        for sketch in merged_sketches
    )
    top_k_rows = (
        sketches_df.groupBy(F.lit(True).alias("all"))
        .agg(*top_k_exprs)
        .drop("all")
        .collect()
    )
    return [
        [item for item in ids if item is not None] for row in top_k_rows for ids in row
    ]
