"""Tests for monitoring jobs, with a reference implementation that evaluates one hour at a time."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests import by_hand
from tests.rows import (
    FAST_SETTINGS,
    at,
    hours,
    make_predictions_and_actuals,
    snapshot,
    table,
    values,
)
from zonecast.errors import DataError, NotStoredError
from zonecast.operators.profile import Snapshot
from zonecast.plans import monitoring
from zonecast.sources.tables import read_table

CONFIG = FAST_SETTINGS.monitor


def make_reference_monitor(data_dir, since) -> by_hand.ReferenceMonitor:
    pairs_pdf = by_hand.load_predictions_with_actuals(data_dir)
    reference_tables = (
        by_hand.read(data_dir, name)
        for name in ("reference_profiles", "reference_zones")
    )
    v1_tables = (pdf[pdf.snapshot_tag == "v1"] for pdf in reference_tables)
    return by_hand.ReferenceMonitor(
        pairs_pdf, *v1_tables, pairs_pdf[pairs_pdf.hour_ts <= "2024-07-31"], since
    )


def test_backtest_requires_snapshot_and_matched_actuals(workspace):
    input_dfs = make_predictions_and_actuals(2, 0)
    empty_snapshot = Snapshot(
        "v1", table("reference_profiles", []), table("reference_zones", [])
    )
    with pytest.raises(NotStoredError):
        monitoring.run_backtest(workspace, *input_dfs, empty_snapshot, hours(0, 2))
    with pytest.raises(DataError, match="has an actual"):
        monitoring.run_backtest(workspace, *input_dfs, snapshot(), hours(2, 9))


def test_scheduled_run_writes_nothing_without_baseline_or_recent_pairs(
    workspace, caplog
):
    input_dfs = make_predictions_and_actuals(30, 0)
    assert (
        monitoring.run_scheduled(workspace, *input_dfs, snapshot(), at(29), CONFIG)
        is None
    )
    assert "no correlation baseline" in caplog.text
    pairs_df = monitoring.load_pairs(*input_dfs, hours(0, 30))
    initial_baseline = values(
        monitoring.seed_baseline(workspace, pairs_df, hours(0, 9)), "feature", "rho"
    )
    assert (
        values(
            monitoring.seed_baseline(workspace, pairs_df, hours(9, 30)),
            "feature",
            "rho",
        )
        == initial_baseline
    )
    assert (
        monitoring.run_scheduled(workspace, *input_dfs, snapshot(), at(200), CONFIG)
        is None
    )
    assert not workspace.alerts.exists()


def test_rerun_overwrites_metrics_and_appends_alerts(workspace):
    pairs_df = monitoring.load_pairs(
        *make_predictions_and_actuals(30, stale_from=22), hours(0, 30)
    )
    baseline_df = monitoring.seed_baseline(workspace, pairs_df, hours(0, 9), CONFIG)
    evaluation = monitoring.evaluate(
        pairs_df, snapshot(), baseline_df, hours(0, 30, step=12), CONFIG
    )
    for _ in range(2):
        assert monitoring.record(workspace, evaluation, CONFIG).n_hours == 3

    assert values(workspace.metrics.read(), "as_of", "zones_with_bias_alert") == [
        (at(0), 0),
        (at(12), 0),
        (at(24), 8),
    ]
    breached_zones = [
        zones
        for _, zones in values(
            workspace.alerts.read(), "alert_id", "breach_details.zone_bias_breaches"
        )
    ]
    assert breached_zones == [[], [], list(range(1, 9))] * 2
