"""Tests for the correctness and shuffle cost of histogram-based gradient boosting."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.plans import count_shuffle_write_rows
from tests.rows import FAST_SETTINGS, make_predictions_and_actuals
from zonecast.operators import model
from zonecast.operators.actuals import build_pairs
from zonecast.operators.model import fit_model
from zonecast.operators.quality import rmse
from zonecast.session import checkpoint, materialize

FEATURE_COLUMNS = ["a", "b", "c", "d", "e"]


def make_noisy_examples(spark, n_train: int):
    feature_exprs = (
        "randn(1) a",
        "double(id % 7) b",
        "greatest(randn(20), 0) c",
        "round(rand(30) * 300) d",
        "randn(40) e",
    )
    features_df = spark.range(0, n_train * 5 // 4, 1, 3).selectExpr(
        "id", *feature_exprs
    )
    return checkpoint(
        features_df.selectExpr(
            *FEATURE_COLUMNS,
            "a * b + sin(d / 40) + c * e + randn(50) label",
            "id % 5 = 0 held_out",
        )
    )


@pytest.fixture(scope="module")
def fair_weather():
    pairs_df = build_pairs(*make_predictions_and_actuals(48, stale_from=48))
    return materialize(
        pairs_df.withColumn("trip_count", expr("trip_count + 5 * temperature_2m"))
    )


def test_additional_trees_do_not_reshuffle_training_rows(spark, fair_weather):
    def count_shuffled_rows(n_trees: int) -> int:
        config = replace(FAST_SETTINGS.model, max_trees=n_trees)
        return count_shuffle_write_rows(
            spark, lambda: fit_model(fair_weather, fair_weather, config=config)
        )

    # Only the fitted tree nodes are shuffled, when Spark loads them as a model.
    assert count_shuffled_rows(5) - count_shuffled_rows(2) <= 3 * (
        2 * FAST_SETTINGS.model.max_leaves + 2
    )


def test_fits_all_rows_of_large_dataset_without_full_shuffle(
    spark, monkeypatch, fair_weather
):
    monkeypatch.setattr(model, "POOL_ROWS", 2_000, raising=False)
    expanded_df = fair_weather.crossJoin(spark.range(100)).withColumn(
        "lag_1h", expr("lag_1h + id / 100")
    )
    train_df = materialize(expanded_df)
    config = replace(FAST_SETTINGS.model, max_trees=2, max_bins=16, patience=2)
    fitted_models = []
    assert (
        count_shuffle_write_rows(
            spark,
            lambda: fitted_models.append(fit_model(train_df, train_df, config=config)),
        )
        < train_df.count() / 4
    )
    train_rmse = fitted_models[0].predict(train_df).agg(rmse()).first()[0]
    assert fitted_models[0].curve[-1] == pytest.approx(
        (train_rmse, train_rmse), rel=1e-9
    )


def test_fits_large_dataset_of_duplicate_rows(spark, monkeypatch, fair_weather):
    monkeypatch.setattr(model, "POOL_ROWS", 500, raising=False)
    train_df = materialize(fair_weather.limit(1).crossJoin(spark.range(20_000)))
    fitted_model = fit_model(
        train_df, train_df, config=replace(FAST_SETTINGS.model, max_bins=8)
    )
    assert fitted_model.predict(train_df).agg(rmse()).first()[0] < 1e-6
