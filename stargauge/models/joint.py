"""Fit additive effects jointly, solving the ridge regression that sequential fitting approximates.

    minimize  sum((rating - mean - effects)^2) + lam * sum(effects^2)

User and genre effects have closed-form solutions given the others, so they are eliminated. A user
effect is a regularized mean. The ratings identify only the sum of a movie's effect and its genre
effect: for a genre combination with k movies, the penalty is minimized by assigning `1 / (k + 1)`
of each of those sums to the genre effect.

The remaining effects are solved by preconditioned conjugate gradient. Each iteration is one job
over the cached ratings, using the Chronopoulos and Gear (1989) variant, which needs inner products
only once per iteration. These are collected as observed metrics while the state is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions import sql
from stargauge.models.additive import AdditiveModel, Term
from stargauge.models.effects import ALL_ROWS, DEFAULT_LAMBDA
from stargauge.operators.block_matrix import BlockMatrix, Step
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.prepare import RELEASED
from stargauge.operators.sparse import NotConverged, SparseMatrix
from stargauge.sources.scratch import (
    WORD_BYTES,
    materialize,
    materialize_observing,
    release,
    row_size_sql,
)

TERM_NAMES = {"movie_id": "bi", "age_rating": "ba", "genres": "bg"}
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class _ConvergenceStats:
    """Loss of the current solution, with error bounds derived from the gradient."""

    loss: float
    # Upper bound on the optimality gap, since the curvature is at least `lam` in every direction.
    excess_loss: float
    # Upper bound on the error of any effect when movies are the only key, in which case the system
    # is diagonally dominant by `lam`.
    largest_error: float


def fit_joint_movie_user(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA, tolerance: float = 0.005
) -> AdditiveModel:
    """Fit movie and user effects, each to within `tolerance` of the joint optimum."""
    return _fit(
        ratings,
        ALL_ROWS,
        ["movie_id"],
        lam,
        lambda stats: stats.largest_error <= tolerance,
    )


def fit_joint_all_keys(
    prepared: DataFrame, lam: float = DEFAULT_LAMBDA, tolerance: float = 0.001
) -> AdditiveModel:
    """Fit movie, user, age and genre-combination effects on ratings made since release, until the
    loss is within a relative `tolerance` of its minimum."""

    def has_converged(stats: _ConvergenceStats) -> bool:
        return stats.excess_loss <= tolerance * (stats.loss - stats.excess_loss)

    return _fit(prepared, RELEASED, list(TERM_NAMES), lam, has_converged)


def _fit(
    ratings: DataFrame,
    where: str,
    keys: Sequence[str],
    lam: float,
    has_converged: Callable[[_ConvergenceStats], bool],
) -> AdditiveModel:
    """Fit effects for `keys` and users on rows matching `where`, centered on the global mean."""
    if lam <= 0:
        raise ValueError("the joint fit has a unique solution only for a positive lam")
    n_ratings, mean = ratings.selectExpr("count(*)", "avg(rating)").first()
    centered = ratings.filter(where).withColumn(
        "centered", F.expr(f"rating - {sql.literal(mean)}")
    )
    levels = _LevelIndex(centered, keys)
    encoded, metrics = materialize_observing(
        levels.encode(centered).select("user_id", *levels.id_columns, "centered"),
        squares="coalesce(sum(centered * centered), 0)",
    )
    aggregates = F.count("*").alias("n"), F.sum("centered").alias("total")
    combinations = materialize(encoded.groupBy(levels.id_columns).agg(*aggregates))
    exploded = encoded.withColumn("level", F.explode(F.array(levels.id_columns)))
    by_user = exploded.groupBy("user_id", "level").agg(*aggregates)
    with (
        BlockMatrix(
            by_user, "user_id", "level", n_ratings, heavy_column=1
        ) as user_matrix,
        SparseMatrix(combinations, levels.id_columns[0]) as combination_matrix,
    ):
        system = _NormalEquations(user_matrix, combination_matrix, levels, float(lam))
        solution = system.solve(metrics["squares"], has_converged)
        users = Lookup.materialize(system.user_effects(solution, 1), "user_id")
    release(encoded, combinations)
    return AdditiveModel(
        mean, n_ratings, (*levels.terms(solution, lam), Term("bu", lam, users))
    )


class _LevelIndex:
    """Maps the values of all keys to numeric `level` IDs so one vector can hold all effects.

    A vector is a DataFrame with `level` and `value` columns. Genres have no entries of their own:
    each movie's entry includes its genre effect, and `family` is the level ID of its genre
    combination. A level ID modulo the number of keys gives the index of its key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._has_families = "genres" in keys
        self._free_keys = [key for key in keys if key != "genres"]
        self.id_columns = [f"{TERM_NAMES[key]}_id" for key in self._free_keys]
        self.value_columns = [TERM_NAMES[key] for key in self._free_keys]

        genre_cols = ["genres"] if self._has_families else []
        grouping_sets = [
            [key, *genre_cols] if key == "movie_id" else [key] for key in keys
        ]
        when_clauses = " ".join(
            f"WHEN grouping({key}) = 0 THEN '{key}'" for key in keys
        )
        key_index = f"array_position({sql.array(map(sql.literal, keys))}, key) - 1"
        level_counts = (
            df.groupingSets(grouping_sets, *keys)
            .agg(
                F.expr(f"CASE {when_clauses} END").alias("key"), F.count("*").alias("n")
            )
            .withColumn(
                "level", F.monotonically_increasing_id() * len(keys) + F.expr(key_index)
            )
        )
        size_exprs = {f"{key}_rows": f"count_if(key = '{key}')" for key in keys}
        for key in keys:
            row_bytes = f"if(key = '{key}', {row_size_sql(level_counts.schema)}, 0)"
            size_exprs[f"{key}_bytes"] = f"coalesce(sum({row_bytes}), 0)"
        self._frame, self._sizes = materialize_observing(level_counts, **size_exprs)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each row's level IDs as `id_columns`."""
        return attach(df, *map(self._ids, self._free_keys, self.id_columns))

    @cached_property
    def entries(self) -> DataFrame:
        """The `level`, `n` and `family` of each vector entry."""
        if not self._has_families:
            return self._frame.selectExpr("level", "n", "bigint(NULL) AS family")
        entries = attach(
            self._frame.filter("key != 'genres'"), self._ids("genres", "genres_id")
        )
        family_expr = "if(key = 'movie_id', genres_id, NULL) AS family"
        return materialize(entries.selectExpr("level", "n", family_expr))

    def values(self, vector: DataFrame) -> list[Lookup]:
        """Return lookups that join a vector's entries onto encoded rows as `value_columns`."""
        lookups = []
        for key, id_col, value_col in zip(
            self._free_keys, self.id_columns, self.value_columns
        ):
            key_entries = vector.filter(
                F.col("level") % len(self._keys) == self._keys.index(key)
            )
            lookups.append(self._by_level(key_entries.toDF(id_col, value_col), key))
        return lookups

    def with_family_totals(self, entries: DataFrame, **totals: str) -> DataFrame:
        """Add SQL aggregates grouped by `family`, defaulting to zero for entries without one."""
        if not self._has_families:
            return entries.withColumns({name: F.lit(0.0) for name in totals})
        grouped = entries.filter("family IS NOT NULL").groupBy("family")
        aggregates = (F.expr(expr).alias(name) for name, expr in totals.items())
        genre_totals = self._by_level(grouped.agg(*aggregates), "genres")
        return attach(entries, genre_totals).fillna(0.0, list(totals))

    def terms(self, vector: DataFrame, lam: float) -> list[Term]:
        """Convert a vector to model terms, separating genre effects from movie effects."""
        entries = self.entries.join(vector, "level")
        entries = self.with_family_totals(entries, shared="sum(value) / (count(*) + 1)")
        net_effects = entries.selectExpr("level", "value - shared AS value")
        genre_effects = entries.selectExpr(
            "family AS level", "shared AS value"
        ).dropDuplicates(["level"])
        terms = []
        for key in self._keys:
            effects = self._of(key).join(
                genre_effects if key == "genres" else net_effects, "level"
            )
            table = effects.selectExpr(key, "n", f"value AS {TERM_NAMES[key]}")
            lookup = Lookup(table, key, self._sizes[f"{key}_bytes"], True)
            terms.append(Term(TERM_NAMES[key], lam, lookup))
        return terms

    def _of(self, key: str) -> DataFrame:
        return self._frame.filter(F.col("key") == key)

    def _ids(self, key: str, name: str) -> Lookup:
        table = self._of(key).selectExpr(key, f"level AS {name}")
        return Lookup(
            table, key, self._sizes[f"{key}_bytes"], has_null_key=key == "genres"
        )

    def _by_level(self, numeric_df: DataFrame, key: str) -> Lookup:
        n_bytes = (
            WORD_BYTES * (len(numeric_df.columns) + 1) * self._sizes[f"{key}_rows"]
        )
        return Lookup(numeric_df, numeric_df.columns[0], n_bytes, has_null_key=False)


@dataclass(frozen=True)
class _NormalEquations:
    """The reduced normal equations `S x = b` after eliminating user and genre effects.

    They need only the count `n` and sum `total` of the centered ratings, stored per user and level
    in `matrix` and per level combination in `combinations`. The `rating_scale` argument is a
    multiplier on those ratings.
    """

    matrix: BlockMatrix
    combinations: SparseMatrix
    levels: _LevelIndex
    penalty: float

    @property
    def lam(self) -> str:
        """The penalty as a SQL literal."""
        return sql.literal(self.penalty)

    def user_effects(self, vector: DataFrame, rating_scale: int) -> DataFrame:
        """Return optimal user effects for the scaled ratings, given the effects in `vector`."""
        users = self.matrix.row_vectors(
            _as_arrays(vector), self._by_user(rating_scale), "found"
        )
        return users.selectExpr("user_id", "bigint(found[1]) AS n", "found[0] AS bu")

    def solve(
        self, squares: float, has_converged: Callable[[_ConvergenceStats], bool]
    ) -> DataFrame:
        """Run conjugate gradient to convergence. `squares` is the loss with all effects at zero.

        The state has one row per vector entry: the solution `x`, the residual `r = b - S x`, the
        search direction `p` and the matrix-vector product `s = S p`.
        """
        entries = self.levels.entries
        zero_vector = entries.selectExpr("level", "0D AS value")
        explained_sql = f"coalesce(sum(bu * bu * (n + {self.lam})), 0)"
        loss = (
            squares
            - self.user_effects(zero_vector, 1).selectExpr(explained_sql).first()[0]
        )
        checkpoint = materialize(
            self._error_sums(zero_vector, 1).join(entries, "level")
        )
        state = checkpoint.selectExpr(
            *entries.columns, "error AS r", "0D AS x", "0D AS p", "0D AS s"
        )

        alpha, prev_gamma = 1.0, float("inf")
        for _ in range(MAX_ITERATIONS):
            state, metrics = materialize_observing(
                self._with_image(state),
                gamma="sum(r * u)",
                delta="sum(w * u)",
                excess_loss=f"sum(r * (r + family_r)) / {self.lam}",
                largest_error=f"max(abs(r)) / {self.lam}",
            )
            release(checkpoint)
            checkpoint = state
            gamma = metrics.pop("gamma")
            delta = metrics.pop("delta")
            if not gamma or has_converged(_ConvergenceStats(loss, **metrics)):
                return state.selectExpr("level", "x AS value")
            beta = gamma / prev_gamma
            alpha = gamma / (delta - beta * gamma / alpha)
            loss, prev_gamma = loss - alpha * gamma, gamma
            p = f"(u + {sql.literal(beta)} * p)"
            s = f"(w + {sql.literal(beta)} * s)"
            updates = (
                f"r - {sql.literal(alpha)} * {s} AS r",
                f"x + {sql.literal(alpha)} * {p} AS x",
            )
            state = state.selectExpr(
                *entries.columns, *updates, f"{p} AS p", f"{s} AS s"
            )
        raise NotConverged(f"the effects did not settle in {MAX_ITERATIONS} iterations")

    def _with_image(self, state: DataFrame) -> DataFrame:
        """Add the preconditioned residual `u`, the product `w = S u` and `r` summed by `family`."""
        state = state.selectExpr("*", f"r / (n + {self.lam}) AS u")
        with_totals = self.levels.with_family_totals(
            state, shared="sum(u) / (count(*) + 1)", family_r="sum(r)"
        )
        errors = self._error_sums(state.select("level", "u"), 0)
        matvec_expr = f"{self.lam} * (u - shared) - error AS w"
        return errors.join(with_totals, "level").selectExpr(
            *state.columns, "family_r", matvec_expr
        )

    def _error_sums(self, vector: DataFrame, rating_scale: int) -> DataFrame:
        """Sum `error` per level: the scaled ratings minus `vector` and the optimal user effects."""
        steps = self._by_user(rating_scale), Step(_sum_weighted_effects)
        user_effect_sums = self.matrix.sweep(_as_arrays(vector), *steps, "sums")
        error_expr = f"{rating_scale} * total - n * ({' + '.join(self.levels.value_columns)}) AS error"
        return (
            self.combinations.attach(*self.levels.values(vector))
            .selectExpr(error_expr, *self.levels.id_columns)
            .selectExpr(
                "error", f"explode({sql.array(self.levels.id_columns)}) AS level"
            )
            .unionByName(user_effect_sums.selectExpr("level", "-sums[0] AS error"))
            .groupBy("level")
            .agg(F.sum("error").alias("error"))
        )

    def _by_user(self, rating_scale: int) -> Step:
        """Build the step that computes each user's effect and rating count.

        Each rating appears in one cell per key, so counts and totals are divided by the key count.
        """
        n_keys = len(self.levels.id_columns)
        penalty = self.penalty

        def aggregate(effects: np.ndarray, cells: np.ndarray) -> np.ndarray:
            return np.hstack(
                [np.ones(cells.shape[1]) @ cells, _sum_weighted_effects(effects, cells)]
            )

        def finalize(sums: np.ndarray) -> np.ndarray:
            n, total, explained = (sums / [n_keys, n_keys, 1]).T
            return np.column_stack(
                [(rating_scale * total - explained) / (n + penalty), n]
            )

        return Step(aggregate, finalize)


def _as_arrays(vector: DataFrame) -> DataFrame:
    return vector.select("level", F.array(vector.columns[1]))


def _sum_weighted_effects(effects: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Sum the opposite dimension's effects per key, weighted by each cell's rating count."""
    return np.einsum("kc,kc->k", effects[..., 0], cells[..., 0])[:, None]
