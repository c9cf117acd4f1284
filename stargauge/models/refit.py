"""Final evaluation on a validation set held out from both tuning and training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stargauge.functions import sql
from stargauge.models import tuning
from stargauge.models.additive import load_model, save_models
from stargauge.models.effects import full_model
from stargauge.models.evaluation import Candidate, error_table
from stargauge.models.fitting import fit_model
from stargauge.sources.store import Store

RESULT_SCHEMA = "fitted_on string, lam double, n_scored bigint, rmse double"


def tune_and_refit(
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    store: Store,
    grid: Sequence[float] = tuning.GRID,
) -> DataFrame:
    """Tune the full model's shrinkage on `test`, refit on `train` and `test`, and save the model.

    Returns the validation error of the original model (`fitted_on` = 'train') and the refitted one
    ('usable'), both over the ratings that the original can predict. If no test rating can be
    predicted, tuning is not possible: no model is saved and the result is empty.
    """
    trials = tuning.shrinkage_trials(tuning.FULL_METHOD, grid=grid)
    fit = tuning.fit_trials(train, trials)
    lam = tuning.best_lambda(tuning.score_trials(fit, test, trials)).first().best_lam
    if lam is None:
        return train.sparkSession.createDataFrame([], RESULT_SCHEMA)

    with store.publish() as draft:
        save_models(draft, model=fit_model(train.unionByName(test), full_model(lam)))
    terms = fit.model(full_model(lam)).terms
    train_lookups = [
        term.table.narrow(f"{term.name} AS train_{term.name}") for term in terms
    ]
    train_pred = " + ".join(
        [sql.literal(fit.mean), *(f"train_{term.name}" for term in terms)]
    )
    scored = load_model(store.load()).predict(validation, *train_lookups)
    candidates = [
        Candidate(
            {"fitted_on": name, "lam": lam}, prediction, f"({train_pred}) IS NOT NULL"
        )
        for name, prediction in {"train": train_pred, "usable": "pred"}.items()
    ]
    return error_table(scored, candidates).drop("n_unscored")
