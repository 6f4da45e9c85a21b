"""Tests for built-in queries that train multiple models, using enough data to train a challenger."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pandas as pd
import pytest

from tests import by_hand
from zonecast.queries import retraining, training


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the queries concurrently with PATIENT_MODEL capped at eight trees and return results by query."""
    queries = (
        retraining.champion_across_runs,
        retraining.roll_back_promotion,
        retraining.tune_challenger,
        training.train_to_best_iteration,
    )

    def run_query(query) -> pd.DataFrame:
        result_pdf = query(spark, data_dir).toPandas()
        return result_pdf.set_index(result_pdf.columns[0]).sort_index()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        for module in (retraining, training):
            patch.setattr(
                module, "PATIENT_MODEL", replace(training.PATIENT_MODEL, max_trees=8)
            )
        return dict(zip(queries, pool.map(run_query, queries), strict=True))


def test_later_runs_evaluate_against_promoted_champion(results):
    first_run, rerun, later_run, _ = results[
        retraining.champion_across_runs
    ].itertuples()
    assert (first_run.champion_version, first_run.promoted) == (1, True)
    assert (first_run.champion_rmse, first_run.monitored_rmse) == pytest.approx(
        (first_run.logged_rmse,) * 2
    )
    assert (rerun.champion_rmse, rerun.promoted) == (
        pytest.approx(first_run.challenger_rmse),
        False,
    )
    assert (
        later_run.champion_version,
        later_run.champion_snapshot,
        later_run.promoted,
    ) == (2, "retrain_20241015_0000", False)
    assert later_run.champion_rmse == pytest.approx(later_run.monitored_rmse)
    assert later_run.monitored_rmse < 0.8 * later_run.logged_rmse


def test_rmse_differs_from_log_only_between_promotion_and_rollback(results, data_dir):
    hourly_pdf = results[retraining.roll_back_promotion]
    pairs_pdf = by_hand.load_predictions_with_actuals(data_dir)
    logged_rmse = ((pairs_pdf.predicted_demand - pairs_pdf.trip_count) ** 2).groupby(
        pairs_pdf.hour_ts
    ).mean() ** 0.5
    promoted_hours = hourly_pdf.index[hourly_pdf.model_version == 2]
    assert list(promoted_hours) == list(
        pd.date_range("2024-10-15 01:00", "2024-10-19 00:00", freq="h")
    )
    assert list(hourly_pdf.index[(hourly_pdf.rmse - logged_rmse).abs() > 1e-9]) == list(
        promoted_hours
    )
    assert (
        len(hourly_pdf),
        hourly_pdf.n_pairs.sum(),
        set(hourly_pdf.drop(promoted_hours).snapshot_tag),
    ) == (4416, len(pairs_pdf), {"v1"})


def test_tuning_selects_one_candidate_that_outperforms_stale_champion(results):
    candidates_pdf = results[retraining.tune_challenger]
    (chosen,) = candidates_pdf[candidates_pdf.chosen].itertuples()
    assert (len(candidates_pdf), chosen.tuning_rmse) == (
        4,
        candidates_pdf.tuning_rmse.min(),
    )
    assert chosen.holdout_rmse < chosen.champion_rmse


def test_learning_curve_flags_iteration_with_lowest_validation_rmse(results):
    curve_pdf = results[training.train_to_best_iteration]
    assert (list(curve_pdf.index), list(curve_pdf.index[curve_pdf.is_best])) == (
        list(range(1, 9)),
        [curve_pdf.val_rmse.idxmin()],
    )
    assert curve_pdf.train_rmse.is_monotonic_decreasing
    assert curve_pdf.val_rmse.min() < curve_pdf.val_rmse[1]
