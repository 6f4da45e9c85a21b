"""Tests for drift scores, using small distributions with hand-computed expected values."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from tests.rows import at, make_df, hours, pairs, snapshot, values
from zonecast.config import MonitorConfig
from zonecast.operators import drift
from zonecast.operators.actuals import aggregate_by_zone_hour
from zonecast.operators.histograms import Histogram
from zonecast.operators.profile import category_frequencies

UNIFORM_HISTOGRAM = ([0.0, 10.0, 20.0], [50, 50])


def make_log_df(*rows):
    return make_df(
        "hour_ts timestamp_ntz, x double", [(at(hour), value) for hour, value in rows]
    )


def compute_psi(feature_values, **settings):
    log_df = make_log_df(*((0, value) for value in feature_values))
    return drift.compute_feature_psi(
        log_df,
        snapshot(x=UNIFORM_HISTOGRAM),
        hours(0, 1),
        MonitorConfig(features=("x",), **settings),
    ).first()


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        pytest.param([0.0, 10.0], 0.0, id="a bin holds its lower edge"),
        pytest.param(
            [-99.0, 99.0, None, math.nan, math.inf],
            0.0,
            id="outliers go to the end bins",
        ),
        pytest.param([1.0, 2.0, 3.0, 20.0], 0.25 * math.log(3), id="shifted"),
        pytest.param(
            [1.0],
            0.5 * math.log(2) + (1e-6 - 0.5) * math.log(2e-6),
            id="an empty bin stays finite",
        ),
    ],
)
def test_psi(numbers, expected):
    score = compute_psi(numbers)
    assert (score.psi, score.breached) == (pytest.approx(expected), expected > 0.25)


def test_psi_threshold_can_be_overridden_per_feature():
    assert not compute_psi([1.0, 2.0, 3.0, 20.0], psi_overrides={"x": 0.3}).breached


def test_histogram_requires_one_more_edge_than_counts():
    with pytest.raises(ValueError, match="lag_1h"):
        Histogram("lag_1h", (0.0, 1.0), (1, 2))


def test_window_excludes_start_hour_and_includes_end_hour():
    config = MonitorConfig(features=("x",), drift_hours=3)
    scores_df = drift.compute_feature_psi(
        make_log_df((-1, 1.0), (1, 1.0), (5, 1.0)),
        snapshot(x=UNIFORM_HISTOGRAM),
        hours(0, 6),
        config,
    )
    assert values(scores_df, "as_of", "n_values") == [
        (at(0), 1),
        (at(1), 2),
        (at(2), 1),
        (at(3), 1),
        (at(5), 1),
    ]


def test_unseen_zones_only_reduce_known_zone_proportions():
    zone_hours_df = aggregate_by_zone_hour(
        pairs(*((zone, 0, 1.0, 1.0) for zone in (1, 2, 9, 9)))
    )
    score = drift.compute_zone_psi(
        zone_hours_df, snapshot({1: 5, 2: 5}), hours(0, 1)
    ).first()
    assert (score.n_pairs, score.n_unseen, score.psi) == (
        4,
        2,
        pytest.approx(0.5 * math.log(2)),
    )


@pytest.mark.parametrize(
    ("trained", "ratio"), [(0.0, 5000.0), (0.125, 4.0), (0.25, 2.0)]
)
def test_null_rate_breaches_above_twice_the_training_rate(trained, ratio):
    reference = snapshot(null_rate=trained, x=UNIFORM_HISTOGRAM)
    config = MonitorConfig(features=("x",))
    score = drift.compute_null_rate_drift(
        make_log_df((0, 1.0), (0, math.nan)), reference, hours(0, 1), config
    ).first()
    assert (score.ratio, score.breached) == (pytest.approx(ratio), ratio > 2)


def test_psi_is_empty_without_reference_histograms_or_zones():
    assert drift.compute_feature_psi(
        make_log_df((0, 1.0)), snapshot(), hours(0, 1), MonitorConfig(features=("x",))
    ).isEmpty()
    assert drift.compute_zone_psi(
        aggregate_by_zone_hour(pairs((1, 0, 1.0, 1.0))), snapshot(), hours(0, 1)
    ).isEmpty()


def test_category_psi_matches_strings_exactly_and_counts_nulls_only_in_reference():
    def make_boroughs_df(*names):
        return make_df(
            "hour_ts timestamp_ntz, borough string", [(at(0), name) for name in names]
        )

    reference = replace(
        snapshot(),
        categories=category_frequencies(
            make_boroughs_df("A", "A", "", None), ["borough"], None
        ),
    )
    current_df = make_boroughs_df("A", "", "", "a", None)
    config = MonitorConfig(psi_overrides={"borough": 4})
    expected_psi = (
        -0.25 * math.log(0.25 / 0.5)
        + 0.25 * math.log(0.5 / 0.25)
        + (1e-6 - 0.25) * math.log(1e-6 / 0.25)
    )
    scores_df = drift.compute_category_psi(
        current_df, reference, ["borough"], hours(0, 1), config
    )
    assert scores_df.collect() == [
        (at(0), "borough", 4, 1, pytest.approx(expected_psi), False)
    ]
