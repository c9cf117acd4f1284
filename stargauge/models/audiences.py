"""Find the top-N users by genre affinity for unrated (cold-start) movies.

A user's affinity for a movie is the mean of their affinities (`taste`) for its tags, so movies with
the same tag set (`mix_id`) share one search. To avoid scoring every user, those with a positive
affinity for a tag are split into tiers by descending affinity, each a few times larger than the
last. A search scans the tiers of its tags in lockstep and stops once a user with the highest
remaining affinity for every tag could not enter the top N. This is the threshold algorithm of
Fagin, Lotem and Naor, and its results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.functions.stats import shrunk_mean
from stargauge.functions.text import TAG_SEPARATOR, distinct_tags, split_tags
from stargauge.models.effects import ALL_ROWS, DEFAULT_LAMBDA, movie_user_model
from stargauge.models.fitting import fit_model
from stargauge.operators.blocks import find, concat_ranges
from stargauge.operators.lookup import Lookup, attach, can_broadcast
from stargauge.operators.ordering import top_per_group
from stargauge.operators.skew import salted_join
from stargauge.session import get_shuffle_partitions
from stargauge.sources.scratch import (
    WriteResult,
    materialize,
    materialize_observing,
    row_size_sql,
    workspace,
)
from stargauge.sources.store import DraftVersion, Version

AUDIENCE_SIZE = 100
# Affinities are rounded to this many decimals for ranking, and must exceed RESOLUTION to qualify.
DECIMALS = 9
RESOLUTION = 10.0**-DECIMALS

# A tag's first tier holds about TIER_GROWTH times the audience size, and each later tier grows the
# cumulative user count by the same factor. Tier boundaries are multiples of the bin width. Neither
# value affects the results.
TIER_GROWTH = 4
AFFINITY_BIN_WIDTH = 2.0**-10
# Number of searches scored against a batch of users in one matrix multiplication.
SEARCHES_PER_MATMUL = 128

AUDIENCE_TYPE = "array<struct<rank: int, user_id: bigint, affinity: double>>"


def fit_tag_affinities(
    draft: DraftVersion,
    ratings: DataFrame,
    movies: DataFrame,
    lam: float = DEFAULT_LAMBDA,
) -> None:
    """Write user-tag affinities to `tastes` and movies with no valid ratings to `unrated`.

    `taste` is the shrunk mean residual of the movie and user model over a user's ratings of movies
    with a given `tag`. User-tag pairs with no ratings are omitted and are implicitly 0.
    """
    model = fit_model(ratings, movie_user_model(lam, ALL_ROWS))
    catalogue = Lookup.measure(movies.select("movie_id", "genres"), "movie_id")
    affinity = shrunk_mean(F.sum(F.col("rating") - F.col("pred")), F.count("*"), lam)
    tag_affinities = (
        model.predict(ratings, catalogue)
        .withColumn("tag", F.explode(distinct_tags(F.col("genres"))))
        .groupBy("user_id", "tag")
        .agg(affinity.alias("taste"))
    )
    unrated = catalogue.frame.join(model.table("bi"), "movie_id", "left_anti")
    draft.write_all({"tastes": tag_affinities, "unrated": unrated})


def publish_audiences(
    draft: DraftVersion, fitted_version: Version, n: int = AUDIENCE_SIZE
) -> None:
    """Write the top `n` users for each unrated movie from `fit_tag_affinities` to `audiences`."""
    with workspace():
        draft.write(
            "audiences",
            audiences(
                fitted_version.table("tastes"), fitted_version.table("unrated"), n
            ),
        )


def audiences(
    tastes: DataFrame, movies: DataFrame, n: int = AUDIENCE_SIZE
) -> DataFrame:
    """Return the `rank`, `user_id` and `affinity` of the top `n` users for each movie.

    Only users with positive affinity qualify, so a movie may have fewer than `n`, and a movie
    without tags has none. Ties are broken by ascending user id. Both inputs are read more than
    once, so they should be materialized.
    """
    if n < 1:
        raise ValueError("an audience needs at least one user")
    tags = F.array_sort(distinct_tags(F.col("genres")))
    movie_tag_sets = movies.select(
        "movie_id", F.array_join(tags, TAG_SEPARATOR).alias("mix_id")
    )
    movie_tag_sets = movie_tag_sets.filter("mix_id != ''")
    tag = F.explode(split_tags(F.col("mix_id"))).alias("tag")
    search_tags = materialize(
        movie_tag_sets.select("mix_id").distinct().select("mix_id", tag)
    )
    tier_bounds = _build_tier_bounds(tastes, search_tags.select("tag").distinct(), n)
    candidate_users = _build_candidate_users(tastes, tier_bounds)

    searches = _checkpoint_searches(_start(search_tags, tier_bounds), 0, n)
    finished = []
    for tier in count():
        finished.append(searches.frame.filter("NOT open").select("mix_id", "audience"))
        if not (n_bytes := searches.metrics["open_bytes"]):
            break
        open_searches = searches.frame.filter("open")
        matches = _visit(open_searches, n_bytes, candidate_users, tier)
        searches = _checkpoint_searches(
            _merge_candidates(open_searches, matches, n), tier + 1, n
        )
    audience_lookup = Lookup.measure(reduce(DataFrame.unionByName, finished), "mix_id")
    return attach(movie_tag_sets, audience_lookup).select(
        "movie_id", F.inline("audience")
    )


def _build_tier_bounds(tastes: DataFrame, wanted: DataFrame, n: int) -> Lookup:
    """Compute `ceilings` for each tag in `wanted`: the maximum affinity from each tier onwards.

    The bounds come from a histogram to avoid sorting each tag's users. A tag with no positive
    affinities has an upper bound of 0.
    """
    clipped_affinity = F.greatest("taste", F.lit(0.0))
    histogram = (
        tastes.groupBy(
            "tag", F.ceil(clipped_affinity / AFFINITY_BIN_WIDTH).alias("step")
        )
        .agg(
            F.count_if(clipped_affinity > 0).alias("n_fans"),
            F.max(clipped_affinity).alias("ceiling"),
        )
        .join(wanted, "tag", "left_semi")
    )
    cumulative_users = F.sum("n_fans").over(
        Window.partitionBy("tag").orderBy(F.desc("step"))
    )
    tier = F.greatest(
        F.ceil(F.log(float(TIER_GROWTH), cumulative_users / n)) - 1, F.lit(0)
    )
    upper_bounds = (
        histogram.withColumn("own_tier", tier)
        .withColumn("tier", F.expr("explode(sequence(0, own_tier))"))
        .groupBy("tag", "tier")
        .agg(F.max("ceiling").alias("ceiling"))
    )
    return Lookup.materialize(_collect_upper_bounds(upper_bounds, "tag"), "tag")


def _collect_upper_bounds(bounds_df: DataFrame, key: str) -> DataFrame:
    """Collect upper bounds per key. They never increase, so a descending sort gives tier order."""
    return bounds_df.groupBy(key).agg(
        F.expr("sort_array(collect_list(ceiling), false) AS ceilings")
    )


def _build_candidate_users(tastes: DataFrame, tier_bounds: Lookup) -> DataFrame:
    """Build one row per user with a positive affinity for any searched tag.

    Each row has at most one entry per searched tag. `tastes` maps tags to affinities, `likes` lists
    the positive ones in scan order, and `best_sums[k]` is the sum of the top k of those.
    """
    tier = "size(filter(ceilings, ceiling -> ceiling >= taste)) - 1 AS tier"
    with_bounds = attach(tastes, tier_bounds).filter("ceilings IS NOT NULL")
    sorted_affinities = "sort_array(likes.taste, false)"
    prefix_sums = f"aggregate({sorted_affinities}, array(0D), (s, x) -> array_append(s, array_max(s) + x))"
    return materialize(
        with_bounds.selectExpr("user_id", f"struct({tier}, tag, taste) AS entry")
        .repartition(get_shuffle_partitions(tastes.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .selectExpr(
            "user_id",
            "map_from_arrays(entries.tag, entries.taste) AS tastes",
            "filter(entries, entry -> entry.taste > 0) AS likes",
        )
        .filter("size(likes) > 0")
        .selectExpr("*", "likes[0].tier AS first_tier", f"{prefix_sums} AS best_sums")
    )


def _start(search_tags: DataFrame, tier_bounds: Lookup) -> DataFrame:
    """Create one search per tag set, with an empty audience and `ceilings` summed per tier."""
    upper_bounds = (
        attach(search_tags, tier_bounds)
        .selectExpr("mix_id", "posexplode(ceilings) AS (tier, ceiling)")
        .groupBy("mix_id", "tier")
        .agg(F.sum("ceiling").alias("ceiling"))
    )
    columns = {
        "tags": split_tags(F.col("mix_id")),
        "audience": F.array().cast(AUDIENCE_TYPE),
    }
    return _collect_upper_bounds(upper_bounds, "mix_id").withColumns(columns)


def _checkpoint_searches(searches: DataFrame, next_tier: int, n: int) -> WriteResult:
    """Materialize searches with an updated threshold (`bar`) and flag unfinished ones as `open`.

    A new candidate's summed affinity must exceed the threshold, which includes a margin for users
    who tie with the last-ranked user after rounding.
    """
    nth_affinity = f"get(audience, {n - 1}).affinity"
    threshold = (
        f"size(tags) * greatest({nth_affinity} - {sql.literal(2 * RESOLUTION)}, 0D)"
    )
    is_open = f"coalesce(get(ceilings, {next_tier}) > bar, false)"
    flagged = searches.withColumn("bar", F.expr(threshold)).withColumn(
        "open", F.expr(is_open)
    )
    # Searches are exploded to one row per tag. The second `mix_id` is an upper bound on tag size.
    row_size = row_size_sql(flagged.select("mix_id", "mix_id", "tags", "bar").schema)
    return materialize_observing(
        flagged, open_bytes=f"sum(if(open, size(tags) * ({row_size}), 0))"
    )


def _visit(searches: DataFrame, n_bytes: int, fans: DataFrame, tier: int) -> DataFrame:
    """Scan one tier of each search's tags and return the users who exceed its threshold.

    To avoid duplicates, a user matches a search only through the first shared tag in scan order.
    Users are scored only if their highest affinities could exceed the threshold.
    """
    if can_broadcast(searches.sparkSession, n_bytes):
        return _search_tier_broadcast(searches, fans, tier)
    searches_by_tag = searches.selectExpr(
        "mix_id", "tags", "bar", "explode(tags) AS tag"
    )
    user_tags = fans.filter(f"first_tier <= {tier}").selectExpr("*", "inline(likes)")
    joined = salted_join(
        searches_by_tag, user_tags.filter(f"tier = {tier}"), "tag", "inner"
    )

    def top_k_sum_sql(n_tags: str) -> str:
        return f"best_sums[least({n_tags}, size(best_sums) - 1)]"

    upper_bound = f"least({top_k_sum_sql('size(tags)')}, taste + {top_k_sum_sql('size(tags) - 1')})"
    total = "aggregate(tags, 0D, (total, t) -> total + coalesce(try_element_at(tastes, t), 0D))"
    is_first_match = (
        "tag = get(filter(likes, entry -> array_contains(tags, entry.tag)), 0).tag"
    )
    return (
        joined.filter(f"{upper_bound} > bar AND {total} > bar AND {is_first_match}")
        .selectExpr("mix_id", "user_id", f"{total} / size(tags) AS affinity")
        .filter(F.col("affinity") > RESOLUTION)
    )


class _SearchGroup(NamedTuple):
    """Searches with the same tag count. `places` indexes each one's tags in the shared `codes`."""

    mix_ids: pa.Array
    bars: np.ndarray
    codes: np.ndarray
    places: np.ndarray


class _UserTagValues(NamedTuple):
    """Sparse user-by-tag values, flattened into a CSR-like layout."""

    starts: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(
        cls, tags: pa.ListArray, values: pa.ListArray, vocabulary: pa.Array
    ) -> _UserTagValues:
        lengths = tags.value_lengths().to_numpy()
        codes = (
            pc.index_in(tags.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        return cls(
            np.cumsum(lengths) - lengths, lengths, codes, values.flatten().to_numpy()
        )

    def table(
        self, fans: np.ndarray, codes: np.ndarray, fill_value: float
    ) -> np.ndarray:
        """Return a dense matrix with a row per user in `fans` and a column per tag in `codes`."""
        entries = concat_ranges(self.starts[fans], self.lengths[fans])
        rows = np.repeat(np.arange(len(fans)), self.lengths[fans])
        matrix = np.full((len(fans), len(codes) + 1), fill_value)
        matrix[rows, find(codes, self.codes[entries])] = self.numbers[entries]
        return matrix[:, :-1]


def _search_tier_broadcast(
    searches: DataFrame, fans: DataFrame, tier: int
) -> DataFrame:
    """Run `_visit` for searches small enough to broadcast, avoiding a row per user-search pair."""
    search_rows = searches.selectExpr(
        "size(tags) AS n_tags", "bar", "mix_id", "tags"
    ).collect()
    tag_to_code = {
        tag: code
        for code, tag in enumerate({tag for row in search_rows for tag in row.tags})
    }
    vocabulary = pa.array(tag_to_code.keys(), pa.string())
    search_groups = []
    for _, group in groupby(sorted(search_rows), lambda row: row.n_tags):
        group_rows = list(group)
        for start in range(0, len(group_rows), SEARCHES_PER_MATMUL):
            _, thresholds, mix_ids, tags = zip(
                *group_rows[start : start + SEARCHES_PER_MATMUL]
            )
            encoded_tags = np.array(
                [[tag_to_code[tag] for tag in tag_set] for tag_set in tags]
            )
            codes = np.unique(encoded_tags)
            tag_indices = np.searchsorted(codes, encoded_tags)
            search_groups.append(
                _SearchGroup(
                    pa.array(mix_ids), np.array(thresholds), codes, tag_indices
                )
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_candidates(batch, vocabulary, search_groups, tier)

    tier_users = fans.filter(
        f"first_tier <= {tier} AND array_contains(likes.tier, {tier})"
    )
    array_exprs = (
        "map_keys(tastes)",
        "map_values(tastes)",
        "likes.tag",
        "likes.tier",
        "best_sums",
    )
    schema = f"mix_id string, user_id {dict(fans.dtypes)['user_id']}, affinity double"
    return tier_users.selectExpr("user_id", *array_exprs).mapInArrow(
        score_batches, schema
    )


def _score_candidates(
    batch: pa.RecordBatch,
    vocabulary: pa.Array,
    search_groups: list[_SearchGroup],
    tier: int,
) -> Iterator[pa.RecordBatch]:
    """Yield users above each search's threshold, excluding those it scanned in an earlier tier."""
    user_ids, *list_arrays, best_sums = batch.columns
    affinities = _UserTagValues.of(*list_arrays[:2], vocabulary)
    tiers = _UserTagValues.of(*list_arrays[2:], vocabulary)
    offsets = best_sums.offsets.to_numpy()
    prefix_sums = best_sums.values.to_numpy()
    for mix_ids, thresholds, codes, tag_indices in search_groups:
        n_tags = tag_indices.shape[1]
        relaxed_thresholds = np.maximum(thresholds - RESOLUTION, RESOLUTION / 2)
        candidates = np.flatnonzero(
            prefix_sums[np.minimum(offsets[:-1] + n_tags, offsets[1:] - 1)]
            > relaxed_thresholds[0]
        )
        matrix, has_tag = affinities.table(candidates, codes, 0.0), np.zeros(
            (len(codes), len(thresholds))
        )
        has_tag[tag_indices.T, np.arange(len(thresholds))] = 1
        user_idx, search_idx = np.divmod(
            np.flatnonzero(matrix @ has_tag > relaxed_thresholds), len(thresholds)
        )
        unique_users, inverse = np.unique(candidates[user_idx], return_inverse=True)
        first_tier = tiers.table(unique_users, codes, np.inf)[
            inverse[:, None], tag_indices[search_idx]
        ].min(axis=1)
        # Sum in tag order so the floating-point result does not depend on how users are batched.
        total = sum(matrix[user_idx, column] for column in tag_indices[search_idx].T)
        is_match = (
            (first_tier == tier)
            & (total > thresholds[search_idx])
            & (total / n_tags > RESOLUTION)
        )
        columns = (
            mix_ids.take(search_idx[is_match]),
            user_ids.take(candidates[user_idx[is_match]]),
            total[is_match] / n_tags,
        )
        yield pa.record_batch(list(columns), ["mix_id", "user_id", "affinity"])


def _merge_candidates(searches: DataFrame, found: DataFrame, n: int) -> DataFrame:
    """Merge new candidates into each search's audience, keeping the top `n`."""
    existing = searches.select("mix_id", F.inline("audience")).drop("rank")
    order = [F.round("affinity", DECIMALS).desc(), "user_id"]
    top_users = top_per_group(existing.unionByName(found), "mix_id", order, n)
    audience = F.sort_array(F.collect_list(F.struct("rank", "user_id", "affinity")))
    audiences_df = top_users.groupBy("mix_id").agg(audience.alias("audience"))
    return searches.select("mix_id", "tags", "ceilings").join(
        audiences_df, "mix_id", "left"
    )
