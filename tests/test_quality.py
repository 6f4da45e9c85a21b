"""Tests for error, bias, calibration and variance metrics on small sets of prediction-actual pairs."""

from __future__ import annotations

import statistics

import pytest

from tests.rows import at, make_df, hours, pairs, values
from zonecast.config import MonitorConfig
from zonecast.functions.clock import to_hour_number
from zonecast.operators import quality
from zonecast.operators.actuals import aggregate_by_zone_hour

TWO_HOUR_SPANS = MonitorConfig(variance_hours=2, variance_history_hours=4)


def test_rolling_error_uses_time_range_and_is_unaffected_by_expired_outlier():
    error_sums_df = quality.compute_error_sums(
        pairs((1, -2, 1e150, 0.0), (1, 0, 13.0, 10.0), (2, 1, 6.0, 10.0)), "hour_ts"
    )
    assert values(
        quality.compute_rolling_error(error_sums_df, hours(0, 4), [2]),
        "as_of",
        "n_preds",
        "rmse",
        "mae",
    ) == [
        (at(0), 1, 3.0, 3.0),
        (at(1), 2, pytest.approx(12.5**0.5), 3.5),
        (at(2), 1, 4.0, 4.0),
        (at(3), 0, None, None),
    ]


def test_bias_streak_resets_on_in_tolerance_missing_or_low_volume_hour():
    predictions_by_hour = {0: 20.0, 1: 2.0, 2: 20.0, 3: 12.5, 4: 20.0, 6: 20.0, 8: 20.0}
    pairs_df = pairs(
        *((1, hour, value, 10.0) for hour, value in predictions_by_hour.items()),
        (1, 7, 20.0, 4.0),
    )
    assert values(
        quality.compute_bias_streaks(aggregate_by_zone_hour(pairs_df)),
        "hour_ts",
        "streak_hours",
        "alert_fired",
    ) == [
        (at(hour), streak, streak >= 3)
        for hour, streak in zip(predictions_by_hour, [1, 2, 3, 0, 1, 1, 1])
    ]


def test_carried_over_streak_continues_only_in_consecutive_hour():
    prior_streaks = [(1, to_hour_number(at(-1)), 5), (2, to_hour_number(at(-2)), 5)]
    prior_streaks = make_df(
        "zone_id bigint, hour bigint, streak_hours int", prior_streaks
    )
    streaks_df = quality.compute_bias_streaks(
        aggregate_by_zone_hour(pairs((1, 0, 20.0, 10.0), (2, 0, 20.0, 10.0))),
        carried=prior_streaks,
    )
    assert values(streaks_df, "zone_id", "streak_hours") == [(1, 6), (2, 1)]


def test_calibration_uses_net_error_and_skips_low_volume_zones():
    pairs_df = pairs(
        (1, 0, 15.0, 10.0), (1, 1, 5.0, 10.0), (2, 0, 12.0, 10.0), (3, 0, 40.0, 4.0)
    )
    calibration_df = quality.calibration(
        aggregate_by_zone_hour(pairs_df), hours(23, 25)
    )
    assert values(
        calibration_df, "as_of", "zone_id", "calibration_error", "breached"
    ) == [
        (at(23), 1, 0.0, False),
        (at(23), 2, 0.2, True),
        (at(24), 1, 0.5, True),
    ]


def compute_variance_metrics(earlier, recent):
    windows = (
        (start_hour, predictions)
        for start_hour, predictions in ((0, earlier), (2, recent))
    )
    pairs_df = pairs(
        *(
            (1, start_hour + (i % 3 > 0), x, 1.0)
            for start_hour, predictions in windows
            for i, x in enumerate(predictions)
        )
    )
    return tuple(
        quality.compute_prediction_variance(
            pairs_df, hours(3, 4), TWO_HOUR_SPANS
        ).first()
    )[1:]


@pytest.mark.parametrize(
    ("earlier", "recent", "expected"),
    [
        pytest.param(
            [0.0, 2.0], [0.0, 2.0, 4.0], (4.0, 2.0, False), id="exactly doubled"
        ),
        pytest.param([0.0, 8.0], [0.0, 2.0], (2.0, 32.0, True), id="collapsed"),
        pytest.param([0.1] * 70, [0.7] * 30, (0.0, 0.0, False), id="constant"),
        pytest.param([0.0, 2.0], [1.0], (None, 2.0, True), id="single pair"),
        pytest.param([], [0.0, 2.0], (None, None, False), id="no history"),
    ],
)
def test_variance_breach_detection(earlier, recent, expected):
    assert compute_variance_metrics(earlier, recent) == expected


def test_variance_is_numerically_stable_for_large_values():
    predictions = [1e9 + step * 0.37 for step in range(20)]
    assert compute_variance_metrics(predictions, predictions)[0] == pytest.approx(
        statistics.variance(predictions), rel=1e-6
    )


def test_median_zone_rmse_weights_zones_equally():
    pairs_df = pairs(
        *[(1, 0, 1.0, 0.0)] * 50, (2, 0, 2.0, 0.0), (3, 0, 5.0, 0.0), (4, 0, 9.0, 0.0)
    )
    summary = quality.summarise_errors(pairs_df, "hour_ts").first()
    assert (summary.n_zones, summary.median_zone_rmse, summary.worst_zone_rmse) == (
        4,
        3.5,
        9.0,
    )
