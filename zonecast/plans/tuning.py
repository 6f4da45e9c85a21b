"""Tune tree hyperparameters for the short retraining window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from zonecast.config import DEFAULTS, ModelConfig, Settings
from zonecast.functions.clock import HOUR, Period
from zonecast.operators.model import DemandModel, fit_models
from zonecast.operators.quality import rmse
from zonecast.session import run_concurrently, create_local_dataframe
from zonecast.sources.schemas import TUNING_RESULTS
from zonecast.sources.workspace import Workspace


def tune(
    workspace: Workspace,
    pairs: DataFrame,
    as_of: datetime,
    candidates: Sequence[ModelConfig],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train each candidate on the same recent pairs, register the best, and store and return all their errors.

    The retraining window is split chronologically into training, validation and holdout sets. The holdout
    affects neither training nor model selection. The equally long validation period drives early stopping
    and model selection; ties go to the simpler model. The result is empty if any set is empty. The
    champion, snapshot and monitoring state are not modified.
    """
    holdout_period = Period.trailing(as_of, settings.retrain.holdout_hours)
    validation_period = Period.trailing(
        holdout_period.start - HOUR, settings.retrain.holdout_hours
    )
    train_period = Period(
        Period.trailing(as_of, settings.retrain.lookback_hours).start,
        validation_period.start,
    )
    split_filters = [
        period.holds("hour_ts")
        for period in (train_period, validation_period, holdout_period)
    ]
    split_sizes = pairs.agg(*map(count_if, split_filters)).first()
    if not min(split_sizes) or not candidates:
        return create_local_dataframe(workspace.spark, [], TUNING_RESULTS)
    train, validation, holdout = map(pairs.where, split_filters)
    (champion_rmse,) = holdout.agg(rmse()).first()

    def evaluate_model(model: DemandModel) -> tuple[DemandModel, float, float]:
        return model, *(
            model.predict(df).agg(rmse()).first()[0] for df in (validation, holdout)
        )

    models = fit_models(train, validation, settings.features, candidates)
    trials = run_concurrently(
        workspace.spark, *(partial(evaluate_model, model) for model in models)
    )
    best_model, *best_errors = min(
        trials,
        key=lambda trial: (
            trial[1],
            trial[0].config.max_leaves,
            -trial[0].config.min_leaf_rows,
        ),
    )
    workspace.tuned_models.register(
        best_model, dict(zip(("tuning_rmse", "holdout_rmse"), best_errors, strict=True))
    )

    def build_result_row(model: DemandModel, *errors: float) -> tuple:
        hyperparams = model.config.max_leaves, model.config.min_leaf_rows
        return (
            as_of,
            *hyperparams,
            *split_sizes,
            model.trees.getNumTrees,
            *errors,
            champion_rmse,
            model is best_model,
        )

    results = create_local_dataframe(
        workspace.spark, [build_result_row(*trial) for trial in trials], TUNING_RESULTS
    )
    workspace.tuning_results.append(results)
    return results
