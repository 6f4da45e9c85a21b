"""Tests for monitoring and retraining history reports, using hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from tests.rows import at, make_df, hours, make_posts_df, table, values
from zonecast.functions.clock import to_hour_number
from zonecast.operators import diagnostics, epochs, promotions
from zonecast.operators.actuals import current_actuals


def history(table_name: str, columns: str, *rows: tuple):
    """Build a history table for one model from (hour offset, *column values) tuples."""
    return table(
        table_name,
        (
            {"as_of": at(hour), **dict(zip(columns.split(), fields))}
            for hour, *fields in rows
        ),
        model_id=1,
    )


def test_false_alarm_and_miss_rates():
    flags = (
        (0, True, False),
        (1, False, False),
        (2, False, False),
        (3, False, False),
        (4, False, True),
    )
    metrics_df = history("metric_rows", "drift_breached performance_degraded", *flags)
    assert diagnostics.compute_false_alarms(metrics_df).first()[2:] == (4, 1, 0.25, 1.0)
    assert diagnostics.compute_breach_rates(metrics_df).first()[1:4] == (5, 0.2, 0.2)


def test_features_are_ranked_by_finite_psi_with_name_as_tiebreaker():
    scores = (0, 0.1, 0.2, 0.9), (1, 0.3, math.nan, 0.1)
    metrics_df = history(
        "metric_rows", "psi__lag_1h psi__lag_24h psi__zone_id", *scores
    )
    ranked = values(
        diagnostics.rank_features_by_psi(metrics_df), "psi_rank", "feature", "n_values"
    )
    assert ranked[:4] == [
        (1, "zone_id", 2),
        (2, "lag_1h", 2),
        (3, "lag_24h", 1),
        (4, "hour_of_day", 0),
    ]


def test_weeks_start_on_monday_and_are_weighted_equally():
    metrics_df = history(
        "metric_rows",
        "retrain_trigger_fired",
        (-1, True),
        (0, True),
        (167, False),
        (168, False),
    )
    trend = sorted(diagnostics.compute_trigger_trend(metrics_df, weeks=2).collect())
    assert [row[2:] for row in trend] == [
        (1, 1.0, 0.75, 0.25),
        (2, 0.5, 0.75, 0.25),
        (1, 0.0, 0.75, 0.25),
    ]


def test_zones_are_deduplicated_per_alert_and_volume_excludes_placeholders():
    zone_lists = ([7, 7, 3], [7, 5, None], None)
    alerts_df = history(
        "alert_log",
        "breach_details",
        *((0, {"zone_bias_breaches": zones}) for zones in zone_lists),
    )
    top_zones_df = diagnostics.get_most_flagged_zones(alerts_df, top=2)
    assert values(
        top_zones_df, "zone_rank", "zone_id", "hours_flagged", "n_zones_flagged"
    ) == [(1, 7, 2, 3), (2, 3, 1, 3)]
    actuals_df = current_actuals(
        make_posts_df((1, 7, 0, 2.0, 1), (2, 7, 1, 4.0, 1), (3, 7, 2, 99.0, 0))
    )
    assert diagnostics.compute_flagged_zone_volume(
        alerts_df, actuals_df, top=1
    ).collect() == [(1, 7, 2, 2, 3.0)]


def test_promotion_audit_recomputes_decisions_from_rmse():
    attempts = (
        (0, True, 10.0, 8.0),
        (1, True, 10.0, 9.9),
        (2, False, 10.0, 11.2),
        (3, False, None, None),
    )
    audit_df = promotions.audit_promotions(
        history("retrain_events", "promoted champion_rmse challenger_rmse", *attempts)
    )
    assert audit_df.first()[2:] == pytest.approx((4, 3, 1, 1, 1, 0.03, 0.2))


def test_response_times_and_run_summary():
    evaluations = (
        (0, 0.1, True),
        (2, 0.3, False),
        (5, 0.3, True),
        (9, 0.3, True),
        (12, 0.4, False),
    )
    metrics_df = history(
        "metric_rows", "psi__lag_1h retrain_trigger_fired", *evaluations
    )
    events_df = history("retrain_events", "promoted", (5, False), (9, True))
    columns = "epoch_no", "first_drift", "hours_to_detect", "hours_to_recover"
    response_times = values(
        promotions.compute_response_times(metrics_df, events_df), *columns
    )
    assert response_times == [(1, at(2), 3.0, 4.0), (2, at(12), None, None)]
    assert diagnostics.summarise_runs(metrics_df, events_df).collect() == [
        (1, 5, 3, 2, 1, at(0), at(9))
    ]


def test_snapshot_is_active_strictly_after_frozen_at():
    freeze_times = (("v1", 0), ("a", 2.2), ("b", 2.5), ("c", 2.5), ("never", 5))
    profiles_df = table(
        "reference_profiles",
        ({"snapshot_tag": tag, "frozen_at": at(hour)} for tag, hour in freeze_times),
    )
    base_hour = to_hour_number(at(0))
    active_ranges = values(
        epochs.get_active_profiles(profiles_df, hours(0, 6), []),
        "first_hour",
        "last_hour",
        "snapshot_tag",
    )
    assert active_ranges == [
        (base_hour + 1, base_hour + 2, "v1"),
        (base_hour + 3, base_hour + 5, "c"),
    ]
    epochs_df = epochs.with_epoch(
        make_df("hour bigint", [(base_hour + hour,) for hour in (0, 2, 3)]),
        profiles_df,
        hours(0, 6),
    )
    assert values(epochs_df, "hour", "epoch_start") == [
        (base_hour + 2, at(0)),
        (base_hour + 3, at(2.5)),
    ]
