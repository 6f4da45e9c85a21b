"""Tests for model training, the offline build and scoring with the champion model."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests import by_hand
from tests.compare import connect
from tests.plans import count_shuffle_write_rows
from tests.rows import (
    FAST_SETTINGS,
    at,
    hours,
    make_predictions_and_actuals,
    stopped_before_publishing,
    values,
)
from zonecast.config import DEFAULTS
from zonecast.errors import DataError, SchemaError
from zonecast.operators import lookup
from zonecast.operators.actuals import build_pairs
from zonecast.operators.model import fit_model
from zonecast.operators.quality import rmse
from zonecast.plans.training import build_offline
from zonecast.queries import serving, training
from zonecast.queries.catalog import stated_sql
from zonecast.session import materialize
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import Workspace


def run_reference_query(data_dir, name):
    return connect(data_dir).sql(stated_sql(name)).to_arrow_table().to_pandas()


def assert_beats_naive_forecasts(scored_pdf, training_mean):
    assert np.isfinite(scored_pdf.predicted_demand).all()
    model_rmse = by_hand.rmse(scored_pdf.predicted_demand, scored_pdf.trip_count)
    assert model_rmse < by_hand.rmse(training_mean, scored_pdf.trip_count)
    assert model_rmse < by_hand.rmse(scored_pdf.lag_168h, scored_pdf.trip_count)


@pytest.fixture(scope="module")
def split(sample_dir):
    return run_reference_query(sample_dir, "build_training_features").merge(
        run_reference_query(sample_dir, "train_validation_split")
    )


@pytest.fixture(scope="module")
def raw_tables(spark, sample_dir):
    return [
        read_table(spark, sample_dir, name)
        for name in ("trip_records", "zone_lookup", "weather_lines")
    ]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory, raw_tables):
    """Return the workspace and summary of a build that was interrupted before champion promotion, then rerun."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("built")))
    with stopped_before_publishing("models/champion"):
        build_offline(workspace, *raw_tables)
    return workspace, build_offline(workspace, *raw_tables).first()


def test_champion_beats_naive_forecasts_on_validation_set(spark, sample_dir, split):
    scored_pdf = training.train_demand_model(spark, sample_dir).toPandas()
    joined_pdf = scored_pdf.merge(split[split.split == "validation"])
    assert len(scored_pdf) == len(joined_pdf) == (split.split == "validation").sum()
    assert_beats_naive_forecasts(
        joined_pdf, split[split.split == "train"].trip_count.mean()
    )


def test_build_summary_matches_stored_model_and_data(built, split):
    (workspace, summary), train = built, split[split.split == "train"]
    assert (summary.n_feature_rows, summary.n_train, summary.champion_version) == (
        len(split),
        len(train),
        1,
    )
    assert (summary.n_zones, summary.first_hour) == (
        train.zone_id.nunique(),
        train.hour_ts.min(),
    )

    _, champion = workspace.registry.load_champion()
    scored_pdf = champion.predict(workspace.training_features.read()).toPandas()
    scored_pdf = scored_pdf.merge(
        split.loc[split.split == "validation", ["zone_id", "hour_ts"]]
    )
    zone_rmses = [
        by_hand.rmse(zone.predicted_demand, zone.trip_count)
        for _, zone in scored_pdf.groupby("zone_id")
    ]
    assert (
        summary.val_rmse,
        summary.worst_zone_rmse,
        summary.median_zone_rmse,
    ) == pytest.approx(
        (
            by_hand.rmse(scored_pdf.predicted_demand, scored_pdf.trip_count),
            max(zone_rmses),
            np.median(zone_rmses),
        )
    )


def test_rebuild_with_unchanged_inputs_is_noop(built, raw_tables):
    workspace, summary = built
    assert build_offline(workspace, *raw_tables).first() == summary
    commit_logs = (
        workspace.trips.history,
        workspace.training_features.history,
        workspace.registry.versions,
    )
    assert [
        len(log.commits()) for log in (*commit_logs, workspace.snapshots.pointer)
    ] == [1, 1, 1, 1]


def test_invalid_zone_lookup_schema_fails_build_before_writing_features(
    workspace, raw_tables
):
    trips, zones, weather = raw_tables
    with pytest.raises(SchemaError, match="zone_name"):
        build_offline(workspace, trips, zones.drop("zone_name"), weather)
    assert not workspace.training_features.exists()


def test_production_hours_are_scored_with_matching_lag_features(
    spark, sample_dir, split
):
    scored_pdf = serving.score_production_hours(spark, sample_dir).toPandas()
    history_pdf = run_reference_query(sample_dir, "contiguous_lag_features").dropna()
    scorable_pdf = history_pdf[
        history_pdf.hour_ts.isin(
            run_reference_query(sample_dir, "build_weather_cache").hour_ts
        )
    ]
    joined_pdf = scored_pdf.round(9).merge(scorable_pdf.round(9))
    assert len(scored_pdf) == len(joined_pdf) == len(scorable_pdf)
    assert set(joined_pdf.model_version) == {"1"}
    assert_beats_naive_forecasts(
        joined_pdf, split[split.split == "train"].trip_count.mean()
    )


def test_request_predictions_are_accurate_and_consistent(spark, sample_dir):
    scored_pdf = serving.score_request_batches(spark, sample_dir).toPandas()
    scorable_pdf = run_reference_query(sample_dir, "online_features")
    assert len(scored_pdf) == len(scored_pdf.merge(scorable_pdf)) == len(scorable_pdf)
    assert (
        scored_pdf.groupby(["zone_id", "hour_ts"]).predicted_demand.nunique().max() == 1
    )
    joined_pdf = scored_pdf.merge(by_hand.load_actuals(sample_dir))
    mean = by_hand.load_predictions_with_actuals(sample_dir).trip_count.mean()
    assert (
        by_hand.rmse(joined_pdf.predicted_demand, joined_pdf.trip_count)
        < by_hand.rmse(mean, joined_pdf.trip_count) / 2
    )


@pytest.fixture(scope="module")
def served():
    return materialize(build_pairs(*make_predictions_and_actuals(48, stale_from=48)))


def test_unseen_zones_and_missing_features_get_reasonable_predictions(served):
    model = fit_model(served, served.limit(0), config=FAST_SETTINGS.model)
    busiest_df = served.where("zone_id = 8")
    cases = (
        {"zone_id": 404},
        {"lag_1h": math.nan, "lag_24h": math.inf, "temperature_2m": math.nan},
        dict.fromkeys(DEFAULTS.features.history_columns, math.nan),
    )
    for overrides in cases:
        input_df = busiest_df.withColumns(
            {name: busiest_df[name] * 0 + value for name, value in overrides.items()}
        )
        assert all(
            55 < value < 100
            for value in values(model.predict(input_df), "predicted_demand")
        )


def test_extreme_feature_values_produce_finite_predictions(served):
    extreme_df = served.withColumns(
        {name: served.zone_id * 2e307 for name in ("lag_1h", "lag_24h")}
    )
    model = fit_model(
        served.union(extreme_df.where("zone_id = 8")),
        served,
        config=FAST_SETTINGS.model,
    )
    df = extreme_df.union(extreme_df.withColumn("zone_id", -served.zone_id))
    assert np.isfinite(values(model.predict(df), "predicted_demand")).all()


def test_training_stops_early_when_validation_error_stops_improving(served):
    config = replace(FAST_SETTINGS.model, max_trees=8, max_leaves=2)
    weather_effect = 5 * (served.temperature_2m - 15)
    train, inverted_df = (
        served.withColumn("trip_count", served.trip_count + sign * weather_effect)
        for sign in (1, -1)
    )
    assert fit_model(train, train, config=config).trees.getNumTrees == 8
    early_stopped_model = fit_model(train, inverted_df, config=config)
    larger_model = fit_model(
        train,
        train,
        config=replace(config, max_trees=early_stopped_model.trees.getNumTrees + 1),
    )
    assert early_stopped_model.trees.getNumTrees < 3
    assert compute_model_rmse(early_stopped_model, inverted_df) < compute_model_rmse(
        larger_model, inverted_df
    )


def compute_model_rmse(model, df) -> float:
    return model.predict(df).agg(rmse()).first()[0]


def test_default_settings_boost_beyond_the_first_tree():
    pairs = build_pairs(*make_predictions_and_actuals(240, stale_from=240))
    df = materialize(
        pairs.withColumn(
            "trip_count", expr("trip_count * (1 + sin(temperature_2m) / 2)")
        )
    )
    train = df.where(hours(0, 200).holds("hour_ts"))
    validation = df.where(hours(200, 240).holds("hour_ts"))
    model, single_tree_model = (
        fit_model(train, validation, config=replace(DEFAULTS.model, max_trees=n))
        for n in (12, 1)
    )
    assert model.trees.getNumTrees > 5
    assert compute_model_rmse(model, validation) < compute_model_rmse(
        single_tree_model, validation
    )


def test_early_stopping_with_patience_saves_best_iteration(workspace, served):
    noisy_df = served.withColumn(
        "trip_count", expr("trip_count + temperature_2m + hash(lag_1h, lag_24h) % 9")
    )
    train = noisy_df.where(hours(0, 36).holds("hour_ts"))
    validation = noisy_df.where(hours(36, 48).holds("hour_ts"))
    config = replace(
        FAST_SETTINGS.model,
        max_trees=54,
        learning_rate=0.4,
        patience=3,
        input_share=0.8,
    )
    model = workspace.registry.load(
        workspace.registry.register(fit_model(train, validation, config=config), {})
    )
    n_trees = model.trees.getNumTrees
    val_errors = [error for _, error in model.curve]
    assert (n_trees, len(val_errors), model.config) == (
        val_errors.index(min(val_errors)) + 1,
        n_trees + 3,
        config,
    )
    assert model.curve[n_trees - 1] == pytest.approx(
        (compute_model_rmse(model, train), compute_model_rmse(model, validation))
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [10_000, 0], ids=["broadcast", "shuffled"]
)
def test_string_column_is_supported_as_categorical_feature(
    served, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    df = served.selectExpr("*", "explode(array('fair', 'none', null)) AS event")
    df = df.withColumn("trip_count", expr("trip_count + if(event <=> 'fair', 90, 0)"))
    model = fit_model(
        df,
        df,
        config=replace(
            FAST_SETTINGS.model, categorical_inputs=("zone_id", "event", "day_of_week")
        ),
    )
    assert model.encoder.inputs == (*DEFAULTS.features.inputs, "event")
    assert compute_model_rmse(model, df) < 3


@pytest.mark.parametrize("last_hour", [23, 24], ids=["on the clock", "off the clock"])
def test_predictions_match_above_broadcast_limit_and_avoid_shuffle_for_valid_hours(
    spark, served, monkeypatch, last_hour
):
    df = served.withColumn(
        "hour_of_day", expr(f"if(hour_of_day = 23, {last_hour}, hour_of_day)")
    )
    model = fit_model(
        df.where("zone_id < 8 AND hour_of_day != 5"), df, config=FAST_SETTINGS.model
    )
    df = df.union(
        df.withColumn("is_weekend", expr("if(zone_id % 2 = 0, null, zone_id)"))
    )
    expected = values(model.predict(df), "zone_id", "hour_ts", "predicted_demand")
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", model.encoder.n_levels - 1)
    scored_df = replace(model, encoder=replace(model.encoder)).predict(df)
    assert values(scored_df, "zone_id", "hour_ts", "predicted_demand") == expected
    assert (count_shuffle_write_rows(spark, scored_df.collect) == 0) == (
        last_hour == 23
    )


def test_model_extrapolates_to_large_demand_surge(served):
    model = fit_model(served, served, config=FAST_SETTINGS.model)
    surge_df = served.withColumns(
        {
            name: served[name] * 50
            for name in (*DEFAULTS.features.history_columns, "trip_count")
        }
    )
    assert (
        compute_model_rmse(model, surge_df)
        < 0.05 * surge_df.agg(avg("trip_count")).first()[0]
    )


def test_fit_model_raises_on_empty_training_set(served):
    with pytest.raises(DataError, match="no rows"):
        fit_model(served.limit(0), served)
