"""Tests for point-in-time features and demand store reports, using hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from tests.rows import at, make_df, hours, make_posts_df, table, values
from zonecast.config import FeatureConfig
from zonecast.operators import serving
from zonecast.operators.actuals import current_actuals
from zonecast.operators.weather import deduplicate_weather

CONFIG = FeatureConfig(lags=(1, 3), rolling_spans=(2,))


@pytest.fixture
def actuals():
    """Zone 1 has hours 0 to 3 (hour 3 is a placeholder). Zone 2 is missing hour 2 and has a NaN count at hour 0."""
    counts = {1: {0: 1.0, 1: 2.0, 2: 4.0, 3: 8.0}, 2: {0: math.nan, 1: 5.0, 3: 6.0}}
    rows = (
        (10 * zone + hour, zone, hour, n, int(hour < 3))
        for zone in counts
        for hour, n in counts[zone].items()
    )
    return current_actuals(make_posts_df(*rows))


@pytest.fixture
def weather_lines():
    return table(
        "weather_lines", [{"line_id": 1, "obs_time": at(3)}], source_file="production"
    )


def test_history_features_require_complete_prior_hours(actuals):
    features = serving.build_history_features(actuals, CONFIG)
    assert sorted(features.collect()) == [
        (1, at(3), 4.0, 1.0, 3.0),
        (1, at(4), 8.0, 2.0, 6.0),
    ]


def test_request_outcomes_use_first_matching_reason(actuals, weather_lines):
    rows = ((1, 3.5, [1, 1, 2, 9]), (2, 3, None), (3, 4, [1]), (4, 0, []))
    requests = table(
        "score_requests",
        ({"request_id": n, "target_ts": at(h), "zone_ids": z} for n, h, z in rows),
    )
    scorable = serving.build_scorable_history(requests, actuals, CONFIG)
    weather = deduplicate_weather(weather_lines)
    counts = serving.count_request_outcomes(requests, scorable, actuals, weather)
    assert values(
        counts, "request_id", "n_requested", "n_no_history", "n_no_weather", "n_scored"
    ) == [
        (1, 4, 2, 0, 2),
        (2, 2, 1, 0, 1),
        (3, 1, 0, 1, 0),
        (4, 2, 2, 0, 0),
    ]
    features = serving.build_request_features(requests, scorable, weather, CONFIG)
    assert values(features, "request_id", "zone_id", "hour_of_day", "lag_1h") == [
        (1, 1, 3, 4.0),
        (2, 1, 3, 4.0),
    ]


def test_serving_skew_compares_logged_and_recomputed_features(actuals):
    log_df = table(
        "prediction_log",
        [{"feat_lag_1h": lag} for lag in (4.0, 1.5, None)],
        zone_id=1,
        target_ts=at(3),
    )
    skew = serving.compute_serving_skew(
        log_df, actuals, FeatureConfig(lags=(1,), rolling_spans=())
    )
    assert skew.collect() == [(at(0).date(), "lag_1h", 3, 2, 1, 2.5)]


def test_reports_history_gaps_and_coverage(actuals, weather_lines):
    assert serving.find_history_gaps(actuals).collect() == [(2, at(2), at(2), 1)]
    report = serving.compute_coverage(weather_lines, actuals, at(2), hours(1, 3))
    assert values(
        report, "scope", "zone_id", "n_entries", "has_probe_hour", "n_in_range"
    ) == [
        ("demand", None, 7, True, 3),
        ("weather", None, 1, False, 0),
        ("zone", 1, 4, True, 2),
        ("zone", 2, 3, False, 1),
    ]


def test_remaining_hours_start_after_last_stored_hour():
    stored_df = make_df("hour_ts timestamp_ntz", [(at(-5),), (at(1),)])
    assert sorted(serving.get_remaining_hours(stored_df, hours(0, 4)).collect()) == [
        (at(2), at(1), 2),
        (at(3), at(1), 2),
    ]
