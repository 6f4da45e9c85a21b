"""Tests for retraining attempts, the effects of model promotion and closed-loop retraining."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests import by_hand
from tests.rows import FAST_SETTINGS, at, hours, make_predictions_and_actuals, values
from zonecast.functions.clock import HOUR
from zonecast.operators.actuals import build_pairs
from zonecast.plans import tuning
from zonecast.queries import retraining as queries
from zonecast.session import materialize


@pytest.fixture(scope="module")
def served():
    return make_predictions_and_actuals(60, stale_from=0)


@pytest.fixture(scope="module")
def stale(served):
    return materialize(build_pairs(*served))


def test_tuning_selects_on_pre_holdout_data_and_does_not_promote(workspace, stale):
    candidates = [
        replace(FAST_SETTINGS.model, max_leaves=max_leaves, min_leaf_rows=min_rows)
        for max_leaves in (8, 4)
        for min_rows in (5, 500)
    ]
    results = tuning.tune(workspace, stale, at(47), candidates, FAST_SETTINGS).collect()
    assert {(row.n_fit, row.n_tuning, row.n_holdout) for row in results} == {
        (24 * 8, 12 * 8, 12 * 8)
    }
    (chosen,) = [row for row in results if row.chosen]
    assert chosen == min(
        results, key=lambda row: (row.tuning_rmse, row.max_leaves, -row.min_leaf_rows)
    )
    holdout_pdf = by_hand.window(
        workspace.tuned_models.load(1).predict(stale, "tuned").toPandas(), at(47), 12
    )
    expected_rmses = [
        by_hand.rmse(holdout_pdf[column], holdout_pdf.trip_count)
        for column in ("tuned", "predicted_demand")
    ]
    assert [chosen.holdout_rmse, chosen.champion_rmse] == pytest.approx(expected_rmses)
    assert (workspace.tuning_results.read().count(), workspace.registry.roles()) == (
        4,
        {},
    )
    assert tuning.tune(workspace, stale, at(20), candidates, FAST_SETTINGS).isEmpty()


@pytest.fixture(scope="module")
def october(awkward_dir):
    """Return all production pairs plus the training and holdout sets used by the built-in retraining queries."""
    pairs_pdf = by_hand.load_predictions_with_actuals(awkward_dir)
    train_pdf = by_hand.window(pairs_pdf, queries.RETRAIN_AT - 120 * HOUR, 600)
    return pairs_pdf, train_pdf, by_hand.window(pairs_pdf, queries.RETRAIN_AT, 120)


def test_retrain_cycle_evaluates_both_models_on_holdout(spark, awkward_dir, october):
    (_, train_pdf, holdout_pdf), outcome = (
        october,
        queries.retrain_cycle(spark, awkward_dir).first(),
    )
    assert (outcome.n_train, outcome.n_holdout) == (len(train_pdf), len(holdout_pdf))
    assert outcome.champion_rmse == pytest.approx(
        by_hand.rmse(holdout_pdf.predicted_demand, holdout_pdf.trip_count)
    )
    assert (
        outcome.challenger_rmse
        < by_hand.rmse(train_pdf.trip_count.mean(), holdout_pdf.trip_count) / 2
    )
    assert (
        outcome.promoted
        == (outcome.improvement_pct > 0.05)
        == (outcome.snapshot_tag == "retrain_20241015_0000")
    )


def test_per_zone_model_comparison_uses_same_holdout_rows(spark, awkward_dir, october):
    (_, train_pdf, holdout_pdf), zones_pdf = (
        october,
        queries.champion_challenger_by_zone(spark, awkward_dir).toPandas(),
    )
    sorted_zones = zones_pdf.sort_values("zone_id").itertuples()
    for zone, (zone_id, group_pdf) in zip(
        sorted_zones, holdout_pdf.groupby("zone_id"), strict=True
    ):
        assert (zone.zone_id, zone.n_holdout) == (zone_id, len(group_pdf))
        assert zone.champion_rmse == pytest.approx(
            by_hand.rmse(group_pdf.predicted_demand, group_pdf.trip_count)
        )
    overall_rmse = np.sqrt(
        np.average(zones_pdf.challenger_rmse**2, weights=zones_pdf.n_holdout)
    )
    assert (
        overall_rmse
        < by_hand.rmse(train_pdf.trip_count.mean(), holdout_pdf.trip_count) / 2
    )


def test_rescoring_changes_only_hours_after_retraining(spark, awkward_dir, october):
    (pairs_pdf, train_pdf, _), result_pdf = (
        october,
        queries.rescore_future(spark, awkward_dir).toPandas(),
    )
    unchanged_pdf = result_pdf[~result_pdf.rescored]
    rescored_pdf = result_pdf[result_pdf.rescored]
    assert (len(result_pdf), len(rescored_pdf)) == (
        len(pairs_pdf),
        (pairs_pdf.hour_ts > queries.RETRAIN_AT).sum(),
    )
    assert (unchanged_pdf.predicted_demand == unchanged_pdf.logged_demand).all()
    assert np.isfinite(rescored_pdf.predicted_demand).all()
    baseline_rmse = by_hand.rmse(train_pdf.trip_count.mean(), rescored_pdf.trip_count)
    assert (
        by_hand.rmse(rescored_pdf.predicted_demand, rescored_pdf.trip_count)
        < baseline_rmse / 2
    )
