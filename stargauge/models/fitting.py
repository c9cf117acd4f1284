"""Fit any number of additive models with one pass over the ratings per key.

Each pass sums the residuals of the effects fitted so far, grouped by key. All models share these
passes, so a grid of 41 models takes the same three passes as a single model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cache, partial
from graphlib import TopologicalSorter
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.models.additive import AdditiveModel
from stargauge.models.effects import ALL_ROWS, Effect, Effects
from stargauge.models.totals import WIDE_TOTALS_THRESHOLD, Fit, TotalsLayout
from stargauge.operators.blocks import (
    UNLIMITED_BATCH_BYTES_CONF,
    count_blocks,
    coalesce_blocks,
)
from stargauge.operators.coverage import ID_KEYS
from stargauge.operators.lookup import Lookup, aggregate_by_each, attach, can_broadcast
from stargauge.operators.packed import PackedRows, should_pack
from stargauge.operators.prepare import RELEASED, TrainingData, TrainingSet
from stargauge.operators.skew import HotKeys
from stargauge.operators.sparse import SparseMatrix
from stargauge.session import use_default_settings
from stargauge.sources.scratch import COMPRESSION_SETTINGS, materialize, release

# Keys that are fully determined by a rating's movie and year.
MOVIE_KEYS = frozenset({"movie_id", "genres", "age_rating"})


def fit_model(train: TrainingData, effects: Effects) -> AdditiveModel:
    """Fit one additive model on valid ratings."""
    return fit_effects(train, effects).model(effects)


def fit_effects(
    train: TrainingData, effects: Iterable[Effect], seen_keys: Iterable[str] = ()
) -> Fit:
    """Fit `effects` and their dependencies on valid ratings that have the referenced columns.

    `seen_keys` lists additional keys to make available through `Fit.seen`.
    """
    train = TrainingSet.of(train)
    fit = Fit({key: TotalsLayout(key) for key in seen_keys})
    for effect in _with_dependencies(effects):
        fit.layouts.setdefault(effect.key, TotalsLayout(effect.key)).include(effect)
    if fit.layouts:
        with ExitStack() as cleanup:
            _run_passes(fit, train, cleanup)
    else:
        fit.n_ratings, fit.mean = train.ratings.selectExpr(
            "count(*)", "avg(rating)"
        ).first()
    return fit


def _with_dependencies(effects: Iterable[Effect]) -> Iterator[Effect]:
    for effect in effects:
        yield from _with_dependencies(effect.after)
        yield effect


def _run_passes(fit: Fit, train: TrainingSet, cleanup: ExitStack) -> None:
    """Run the aggregation passes in dependency order.

    If the totals are too large to broadcast, ratings are shuffled once by movie and once by user.
    """
    keys, *remaining = _group_keys_by_pass(fit)
    movie_cleanup = cleanup.enter_context(ExitStack())
    if remaining and train.catalogue:
        train = movie_cleanup.enter_context(train.laid_out(_unused_columns(fit, train)))
    _run_first_pass(fit, train, keys)
    upstream_keys = set(
        chain.from_iterable(layout.follows for layout in fit.layouts.values())
    )
    spark = train.ratings.sparkSession
    hot_keys = cache(partial(_find_hot_keys, train))
    join = partial(train.prepared, hot_keys=hot_keys)
    needs_catalogue = bool(train.catalogue)
    n_blocks = count_blocks(spark, fit.n_ratings)
    use_packing = False
    while remaining:
        lookups = [fit.totals[key] for key in keys if key in upstream_keys]
        df = join(*lookups)
        if len(remaining) > 1 and set(ID_KEYS).isdisjoint(chain(*remaining)):
            _fit_low_cardinality_keys(
                fit, coalesce_blocks(df, n_blocks) if use_packing else df, remaining
            )
            return
        keys, *remaining = remaining
        is_wide = len(keys) == 1 and _has_wider_totals(fit, *keys)
        is_shuffled = needs_catalogue or not all(
            can_broadcast(spark, lookup.n_bytes) for lookup in lookups
        )
        partition_by_user = is_shuffled and remaining and keys == ["user_id"]
        use_packing = partition_by_user and train.layout and should_pack(fit.n_ratings)
        if is_shuffled and (is_wide or remaining) and not use_packing:
            df = materialize(df)
            cleanup.callback(release, df)
            movie_cleanup.close()
        join = partial(attach, df, hot_keys=hot_keys)
        needs_catalogue = False
        if partition_by_user:
            if use_packing:
                by_user = _pack_by_user(fit, train, df, n_blocks)
            else:
                by_user = SparseMatrix(
                    df, "user_id", max(n_blocks, len(df.inputFiles()))
                )
            cleanup.enter_context(by_user)
            movie_cleanup.close()
            df = by_user.cells
            join = by_user.attach
            is_wide = False
        if (
            use_packing
            and len(fit.layouts["user_id"].residuals) <= WIDE_TOTALS_THRESHOLD
        ):
            fit.totals["user_id"] = _aggregate_within_blocks(fit, by_user, "user_id")
        else:
            wide_hot_keys = hot_keys(*keys) if is_wide else None
            fit.totals |= aggregate_by_each(
                df, _build_aggregates(fit, keys), wide=wide_hot_keys
            ).lookups


def _pack_by_user(
    fit: Fit, train: TrainingSet, df: DataFrame, n_blocks: int
) -> PackedRows:
    """Pack rows into blocks by user, ordering movies by count so similar totals are adjacent.

    Movie IDs are dropped before the shuffle unless a later pass reads them.
    """
    count_cols = (layout.count(ALL_ROWS) for layout in fit.layouts.values())
    sort_cols = [*(name for name in count_cols if name in df.columns), "movie_id"]
    needs_movie_id = (
        "movie_id" in fit.layouts.keys() - fit.totals.keys() or _has_custom_filters(fit)
    )
    hot_keys = HotKeys.find(train.ratings, "user_id", n_blocks)
    return PackedRows(
        df,
        hot_keys,
        n_blocks,
        sort_cols,
        left_behind=[] if needs_movie_id else ["movie_id"],
    )


def _aggregate_within_blocks(fit: Fit, packed: PackedRows, key: str) -> Lookup:
    """Aggregate totals by the key the rows are already partitioned on, avoiding another shuffle."""
    layout = fit.layouts[key]
    count_cols = {where: f"_n{slot}" for where, slot in layout.filters.items()}
    sum_cols = {residual: f"_sum{slot}" for residual, slot in layout.residuals.items()}
    summands = {name: f"if({where}, 1L, NULL)" for where, name in count_cols.items()}
    for (after, where), name in sum_cols.items():
        summands[name] = f"if({where}, double({_residual_sql(fit, after)}), NULL)"
    columns = layout.columns(
        count_cols.get, lambda after, where: sum_cols[after, where]
    )
    select_exprs = (f"{sql} AS {name}" for name, sql in columns.items())
    totals = packed.sums(summands).selectExpr(key, *select_exprs)
    with use_default_settings(
        totals.sparkSession, UNLIMITED_BATCH_BYTES_CONF | COMPRESSION_SETTINGS
    ):
        return Lookup.materialize(totals, key)


def _unused_columns(fit: Fit, train: TrainingSet) -> set[str]:
    """Return the columns that can be pruned because no pass reads them."""
    if _has_custom_filters(fit):
        return set()
    columns = {*train.ratings.columns, *train.catalogue.frame.columns}
    return columns - {"movie_id", "rating", "release_year", *fit.layouts}


def _has_custom_filters(fit: Fit) -> bool:
    """Return whether any effect has a caller-defined filter, which could reference any column."""
    filters = chain.from_iterable(layout.filters for layout in fit.layouts.values())
    return not {ALL_ROWS, RELEASED}.issuperset(filters)


def _find_hot_keys(train: TrainingSet, key: str) -> HotKeys:
    return HotKeys.find(
        train.ratings if key in train.ratings.columns else train.prepared(), key
    )


def _group_keys_by_pass(fit: Fit) -> Iterator[list[str]]:
    """Yield the keys for each pass in dependency order. Independent keys share a pass."""
    sorter = TopologicalSorter(
        {key: layout.follows for key, layout in fit.layouts.items()}
    )
    sorter.prepare()
    while sorter.is_active():
        keys = sorted(sorter.get_ready())
        yield keys
        sorter.done(*keys)


def _has_wider_totals(fit: Fit, key: str) -> bool:
    """Return whether `key` has many more sum columns than the totals joined to its ratings."""
    n_joined = sum(
        len(fit.layouts[upstream].residuals) for upstream in fit.layouts[key].follows
    )
    return len(fit.layouts[key].residuals) > n_joined + WIDE_TOTALS_THRESHOLD


def _run_first_pass(fit: Fit, train: TrainingSet, keys: list[str]) -> None:
    """Fit the keys with no dependencies and derive the global mean from their raw rating sums."""
    base_effect = Effect("plain", keys[0])
    layout = fit.layouts[keys[0]]
    layout.include(base_effect)
    filters = set(chain.from_iterable(fit.layouts[key].filters for key in keys))
    if MOVIE_KEYS.issuperset(keys) and filters <= {ALL_ROWS, RELEASED}:
        df, weight = train.by_movie(), "_n"
    else:
        df, weight = train.prepared(), "1L"
    fit.totals, overall = aggregate_by_each(
        df,
        _build_aggregates(fit, keys, weight),
        n=fit.support(base_effect),
        total=layout.total(base_effect),
    )
    if overall["n"]:
        fit.n_ratings, fit.mean = overall["n"], overall["total"] / overall["n"]


def _fit_low_cardinality_keys(fit: Fit, df: DataFrame, passes: list[list[str]]) -> None:
    """Fit a chain of low-cardinality keys, such as age and then genres, in a single pass.

    Pre-aggregates by all of the keys together. Their effects are constant within each group, so
    they can be subtracted from the group's sums.
    """
    group_keys = list(chain(*passes))
    filters = dict.fromkeys(chain(*(fit.layouts[key].filters for key in group_keys)))
    residuals = dict.fromkeys(
        chain(*(fit.layouts[key].residuals for key in group_keys))
    )
    count_cols = {where: f"_cell_n{index}" for index, where in enumerate(filters)}
    sum_cols = {
        residual: f"_cell_sum{index}" for index, residual in enumerate(residuals)
    }
    aggregated = materialize(
        df.groupBy(group_keys).agg(
            *(
                F.expr(_count_sql(where)).alias(name)
                for where, name in count_cols.items()
            ),
            *(
                F.expr(_residual_sum_sql(fit, *residual)).alias(name)
                for residual, name in sum_cols.items()
            ),
        )
    )

    def count_sql(where: str) -> str:
        return f"sum({count_cols[where]})"

    def total_sql(after: Effects, where: str) -> str:
        effect_sums = (
            f"{count_cols[where]} * {fit.estimate(dep)}"
            for dep in after
            if dep.key in group_keys
        )
        return f"sum({' - '.join([sum_cols[after, where], *effect_sums])})"

    for keys in passes:
        joined = attach(
            aggregated, *(fit.totals[key] for key in group_keys if key in fit.totals)
        )
        columns = {key: fit.layouts[key].columns(count_sql, total_sql) for key in keys}
        fit.totals |= aggregate_by_each(joined, columns).lookups
    release(aggregated)


def _build_aggregates(
    fit: Fit, keys: list[str], weight: str = "1L"
) -> dict[str, dict[str, str]]:
    count_sql = partial(_count_sql, weight=weight)
    return {
        key: fit.layouts[key].columns(count_sql, partial(_residual_sum_sql, fit))
        for key in keys
    }


def _count_sql(where: str, weight: str = "1L") -> str:
    """Build a SQL count that is null instead of zero, so an effect with no ratings is also null."""
    return f"sum({weight}) FILTER (WHERE {where})"


def _residual_sum_sql(fit: Fit, after: Effects, where: str) -> str:
    return f"sum({_residual_sql(fit, after)}) FILTER (WHERE {where})"


def _residual_sql(fit: Fit, after: Effects) -> str:
    """Build SQL for the rating minus the effects in `after` that are already fitted."""
    fitted = (fit.estimate(effect) for effect in after if effect.key in fit.totals)
    return " - ".join(["rating", *fitted])
