"""Sufficient statistics from fitting: the counts and residual sums that effects are derived from.

Effects that differ only in their own shrinkage share one sum, and all sums for a key share a table.
Any of the fitted models can then be computed arithmetically from those tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from stargauge.functions import sql
from stargauge.models.additive import AdditiveModel, Term
from stargauge.models.effects import ALL_ROWS, Effect, Effects
from stargauge.operators.lookup import Lookup, attach

# Above this many sums, a key's totals table is wider than the source ratings.
WIDE_TOTALS_THRESHOLD = 8


@dataclass
class TotalsLayout:
    """The column layout of one key's totals: a count per row filter, plus the residual sums.

    When there are many sums, they are packed into one array column to keep joined rows narrow
    enough for whole-stage code generation.
    """

    key: str
    filters: dict[str, int] = field(default_factory=lambda: {ALL_ROWS: 0})
    residuals: dict[tuple[Effects, str], int] = field(default_factory=dict)

    def include(self, effect: Effect) -> None:
        """Register an effect's count and sum, reusing any that another effect already defines."""
        self.filters.setdefault(effect.where, len(self.filters))
        self.residuals.setdefault((effect.after, effect.where), len(self.residuals))

    def count(self, where: str) -> str:
        """Return the name of the column that counts the rows matching `where`."""
        return f"_{self.key}_n{self.filters[where]}"

    def total(self, effect: Effect) -> str:
        """Return SQL for the sum of an effect's ratings minus earlier effects, not mean-centered."""
        index = self.residuals[effect.after, effect.where]
        return (
            f"_{self.key}_sums[{index}]" if self._packed else f"_{self.key}_sum{index}"
        )

    def columns(
        self, count_sql: Callable[[str], str], sum_sql: Callable[[Effects, str], str]
    ) -> dict[str, str]:
        """Map each column to its aggregate, using SQL builders for counts and residual sums."""
        counts = {self.count(where): count_sql(where) for where in self.filters}
        sums = [
            sum_sql(prior_effects, where) for prior_effects, where in self.residuals
        ]
        if self._packed:
            return counts | {f"_{self.key}_sums": sql.array(sums)}
        return counts | {
            f"_{self.key}_sum{index}": expr for index, expr in enumerate(sums)
        }

    @property
    def follows(self) -> set[str]:
        """The keys whose effects are subtracted to compute this key's residuals."""
        return {
            effect.key
            for prior_effects, _ in self.residuals
            for effect in prior_effects
        }

    @property
    def _packed(self) -> bool:
        return len(self.residuals) > WIDE_TOTALS_THRESHOLD


@dataclass
class Fit:
    """The training mean and per-key totals, with SQL builders that derive effects from them."""

    layouts: dict[str, TotalsLayout]
    totals: dict[str, Lookup] = field(default_factory=dict)
    n_ratings: int = 0
    mean: float | None = None

    def attach_to(self, rows: DataFrame, *extra_lookups: Lookup) -> DataFrame:
        """Join the totals referenced by this fit's SQL, and any extra lookups, onto `rows`."""
        return attach(rows, *extra_lookups, *self.totals.values())

    def support(self, effect: Effect) -> str:
        """Return SQL for the number of ratings an effect was fitted on; null if there are none."""
        return self.layouts[effect.key].count(effect.where)

    def residual_sum(self, effect: Effect) -> str:
        """Return SQL for an effect's residual sum, which is independent of its shrinkage."""
        total = self.layouts[effect.key].total(effect)
        return f"({total} - {self.support(effect)} * {sql.literal(self.mean)})"

    def estimate(self, effect: Effect) -> str:
        """Return SQL for an effect's estimate; null for a key it was not fitted on."""
        lam = sql.literal(float(effect.lam))
        return f"{self.residual_sum(effect)} / ({self.support(effect)} + {lam})"

    def prediction(self, effects: Effects) -> str:
        """Return SQL for the mean plus the effects, unclamped; null if any effect is missing."""
        return " + ".join([sql.literal(self.mean), *map(self.estimate, effects)])

    def predicts(self, effects: Effects) -> str:
        """Return a SQL predicate for whether every effect is available for a row."""
        return " AND ".join(
            [ALL_ROWS, *(f"{self.support(e)} IS NOT NULL" for e in effects)]
        )

    def seen(self, *keys: str) -> str:
        """Return a SQL predicate for whether each of a row's keys appears in the training set."""
        counts = (self.layouts[key].count(ALL_ROWS) for key in keys)
        return " AND ".join([ALL_ROWS, *(f"{count} IS NOT NULL" for count in counts)])

    def table(self, effect: Effect, **extra_columns: str) -> DataFrame:
        """Return a DataFrame of an effect's key, `n`, any `extra_columns` (SQL) and estimate."""
        columns = {
            "n": self.support(effect),
            **extra_columns,
            effect.name: self.estimate(effect),
        }
        fitted = self.totals[effect.key].frame.filter(self.predicts((effect,)))
        return fitted.selectExpr(
            effect.key, *(f"{columns[name]} AS {name}" for name in columns)
        )

    def model(self, effects: Effects) -> AdditiveModel:
        """Build an additive model from the given effects."""
        terms = (
            Term(
                effect.name,
                effect.lam,
                replace(self.totals[effect.key], frame=self.table(effect)),
            )
            for effect in effects
        )
        return AdditiveModel(self.mean, self.n_ratings, tuple(terms))
