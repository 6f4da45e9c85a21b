"""Tests for building feature tables from raw trips and weather, and for time-based splits."""

from __future__ import annotations

import logging
import math
from itertools import product

import pytest

from tests.rows import at, make_df, table, trips, values
from zonecast.config import DEFAULTS, FeatureConfig, SplitConfig
from zonecast.errors import DataError, SchemaError
from zonecast.operators.splits import time_split
from zonecast.plans import feature_tables

JULY = ("2024-07",)
SHORT = FeatureConfig(
    training_months=JULY, production_months=JULY, lags=(1, 2), rolling_spans=(3,)
)


def make_weather_df(*rows):
    columns = ("line_id", "source_file", "obs_time", "temperature_2m")
    return table("weather_lines", (dict(zip(columns, row)) for row in rows))


def test_hours_without_trips_are_filled_with_zero():
    grid_df = feature_tables.build_demand_grid(trips((1, 1.2), (1, 1.9), (1, 3)), JULY)
    counts = dict(values(grid_df, "hour_ts", "trip_count"))
    assert len(counts) == 31 * 24
    assert [counts[at(hour)] for hour in range(5)] == [0, 2, 0, 1, 0]
    assert sum(counts.values()) == 3


def test_invalid_trips_are_dropped_and_logged(caplog):
    trips_df = trips(
        (1, 0), (1, 0, 0.0), (1, 0, -2.0), (1, 0, math.nan), (1, 0, None), (None, 0)
    )
    with caplog.at_level(logging.INFO):
        assert values(
            feature_tables.count_trips(trips_df), "zone_id", "trip_count"
        ) == [(1, 1)]
    assert "dropped 5 invalid trips of 6" in caplog.text


def test_raises_when_no_valid_trips_remain():
    with pytest.raises(DataError, match="no trip is left"):
        feature_tables.build_demand_grid(trips((1, 0, 0.0)), JULY)


def test_schema_error_names_missing_trip_column():
    with pytest.raises(SchemaError, match="passenger_count"):
        feature_tables.build_demand_grid(trips((1, 0)).drop("passenger_count"), JULY)


def test_grid_excludes_low_volume_zones_and_zones_without_trips_in_range():
    trips_df = trips((1, 0), (1, 500), (2, 0), (2, -1), (3, 800), (3, 801))
    assert set(
        values(
            feature_tables.build_demand_grid(trips_df, JULY, min_zone_total=2),
            "zone_id",
        )
    ) == {1}


def test_lag_and_rolling_features_use_only_earlier_hours_of_same_zone():
    history_df = feature_tables.build_production_history(
        trips(*[(1, 0)] * 3, (1, 1), *[(2, 743)] * 9), SHORT
    )
    first_hours_df = history_df.filter("hour_ts < '2024-07-01 04:00' AND zone_id = 1")
    assert values(
        first_hours_df, "hour_ts", "trip_count", "lag_1h", "lag_2h", "rolling_mean_3h"
    ) == [
        (at(0), 3, None, None, None),
        (at(1), 1, 3.0, None, 3.0),
        (at(2), 0, 1.0, 3.0, 2.0),
        (at(3), 0, 0.0, 1.0, 4 / 3),
    ]
    assert set(values(history_df.filter("zone_id = 2"), "lag_1h")) == {None, 0.0}


def test_production_months_must_be_consecutive():
    with pytest.raises(ValueError, match="follow one another"):
        feature_tables.build_production_history(
            trips((1, 0)), FeatureConfig(production_months=("2024-07", "2024-09"))
        )


def test_model_has_thirteen_distinct_features():
    assert len(set(DEFAULTS.features.inputs)) == len(DEFAULTS.features.inputs) == 13


def test_rebuild_overwrites_feature_table_and_deduplicates_weather(workspace, caplog):
    weather_df = make_weather_df(
        (2, "training", at(5), 9.0),
        (1, "training", at(5), 20.0),
        (0, "production", at(6), 1.0),
    )
    feature_tables.write_training_features(
        workspace, trips((1, 0), (2, 0)), weather_df, SHORT
    )
    with caplog.at_level(logging.INFO):
        feature_tables.write_training_features(
            workspace, trips((3, 0)), weather_df, SHORT
        )
    features_df = workspace.training_features.read()
    assert values(features_df, "zone_id") == [3] * (744 - 2)
    assert values(
        features_df.dropna(subset="temperature_2m"), "hour_ts", "temperature_2m"
    ) == [(at(5), 20.0)]
    assert "dropped 2 warm-up rows" in caplog.text
    assert "precipitation is null in 100.00%" in caplog.text


def test_weather_cache_requires_at_least_one_source(workspace, caplog):
    with pytest.raises(DataError, match="neither"):
        feature_tables.write_weather_cache(
            workspace, make_weather_df((1, "other", at(0), 1.0))
        )
    assert (
        feature_tables.write_weather_cache(
            workspace, make_weather_df((1, "production", at(0), 1.0))
        ).count()
        == 1
    )
    assert "no training weather" in caplog.text


def make_hour_zone_grid(n_hours, zone_ids):
    return make_df(
        "hour_ts timestamp_ntz, zone_id bigint",
        product(map(at, range(n_hours)), zone_ids),
    )


def test_time_split_bounds_are_inclusive():
    split_df = time_split(
        make_hour_zone_grid(6, [1]),
        SplitConfig(train_end=at(1), validation_start=at(3), validation_end=at(4)),
    )
    split_names = [name for _, name in values(split_df, "hour_ts", "split")]
    assert split_names == [
        "train",
        "train",
        "unused",
        "validation",
        "validation",
        "unused",
    ]


def test_fallback_split_breaks_hour_ties_by_zone_id(caplog):
    split_names = [
        name
        for *_, name in values(
            time_split(make_hour_zone_grid(2, range(-5, 6))),
            "hour_ts",
            "zone_id",
            "split",
        )
    ]
    assert split_names == ["train"] * 17 + ["validation"] * 5
    assert "falling back" in caplog.text
