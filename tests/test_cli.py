"""Tests for the CLI, config overrides and source file readers."""

from __future__ import annotations

import json
import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from tests.rows import at, values
from zonecast import cli
from zonecast.config import DEFAULTS
from zonecast.errors import SchemaError
from zonecast.sources import deliveries


@pytest.fixture
def zonecast(spark, workspace, sample_dir, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(command: str) -> str:
        cli.main(
            ["--workspace", workspace.root.path, "--data", sample_dir, *command.split()]
        )
        return capsys.readouterr().out

    return run


def test_settings_are_overridden_by_section():
    settings = DEFAULTS.overridden(
        "features.lags = [1, 2]\n[split]\ntrain_end = 2022-12-31T00:00:00"
    )
    assert (settings.features.lags, settings.split.train_end) == (
        (1, 2),
        datetime(2022, 12, 31),
    )
    assert settings.monitor == DEFAULTS.monitor


@pytest.mark.parametrize(
    "toml", ["monitor.psi = 1", "monitors.psi_threshold = 1", "features.lags = [0]"]
)
def test_unknown_or_invalid_settings_are_rejected(toml):
    with pytest.raises(ValueError):
        DEFAULTS.overridden(toml)


def test_missing_prerequisite_exits_with_error_message(zonecast):
    with pytest.raises(SystemExit, match="no prediction log"):
        zonecast("backtest")


def test_end_to_end_from_raw_trips_to_export(zonecast, workspace, tmp_path):
    overrides = '--set model.max_trees=2 --set model.max_leaves=4 --set features.training_months=["2023-01","2023-07"]'
    date_range = "--start 2024-07-08 --end 2024-07-10"
    assert "champion_version" in zonecast(f"{overrides} build")
    zonecast("build-production")
    zonecast("seed-demand")
    assert "n_skipped=0" in zonecast(f"score {date_range}")
    assert "lag_1h" in zonecast(f"seed-baseline {date_range}")
    assert "n_hours=8" in zonecast(f"backtest {date_range} --every 6")
    assert "n_hours=1" in zonecast("monitor --as-of 2024-07-09T23:30")
    assert "data_error" in zonecast("retrain --as-of 2024-07-09T23:30")
    assert "tuning_rmse" in zonecast("tune --as-of 2024-07-09T23:30")
    zonecast("roll-back 1 --as-of 2024-07-09")
    assert zonecast(f"versions {date_range}").count(" v1|") == 48

    zonecast(f"gauges --output {tmp_path}/gauges")
    assert set(pd.read_parquet(tmp_path / "gauges").as_of) == {
        pd.Timestamp("2024-07-09 23:00")
    }
    text = "".join(
        Path(path).read_text() for path in zonecast(f"export {tmp_path}/export").split()
    )
    assert (
        text.count("forecast_label_kl{"),
        text.count("forecast_retrain_attempted{"),
    ) == (9, 1)


def test_stream_processes_available_files_and_stops(
    zonecast, workspace, sample_dir, tmp_path
):
    (tmp_path / "inbox" / "demand_posts").mkdir(parents=True)
    shutil.copy(
        f"{sample_dir}/demand_posts.parquet", tmp_path / "inbox" / "demand_posts"
    )
    zonecast(f"stream actuals {tmp_path}/inbox")
    assert sum(values(workspace.demand.read(), "n_posts")) == len(
        pd.read_parquet(f"{sample_dir}/demand_posts.parquet")
    )


def test_rejected_file_is_reported(zonecast, sample_dir):
    assert "trip_distance is missing" in zonecast(
        f"land-files --file 2025-04 {sample_dir}/delivery_2025_04.parquet"
    )


def test_report_command_runs_query_by_name(zonecast):
    assert "n_promotions" in zonecast("report run_summary")


def test_read_trip_files_normalises_types_and_column_names(spark, tmp_path):
    trip = {
        "tpep_pickup_datetime": at(0),
        "PULocationID": 4,
        "passenger_count": 1.0,
        "trip_distance": 2,
    }
    july_pdf = pd.DataFrame([trip]).astype({"tpep_pickup_datetime": "datetime64[us]"})
    july_pdf.to_parquet(tmp_path / "2024-07.parquet")
    july_pdf.astype({"PULocationID": "int32"}).rename(columns=str.lower).to_parquet(
        tmp_path / "2024-08.parquet"
    )
    july_pdf.drop(columns="trip_distance").to_parquet(tmp_path / "2024-09.parquet")
    pattern = f"{tmp_path}/{{month}}.parquet"
    trips_df = deliveries.read_trip_files(spark, pattern, ["2024-07", "2024-08"])
    assert sorted(trips_df.collect()) == [
        (month, at(0), 4, 1, 2.0, None) for month in ("2024-07", "2024-08")
    ]
    with pytest.raises(SchemaError, match="2024-09.parquet: trip_distance"):
        deliveries.read_trip_files(spark, pattern, ["2024-09"])


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        '"LocationID","Borough","Zone","other"\n1,"North","Dock, ""old""",x\n'
    )
    (tmp_path / "weather.csv").write_text(
        "time,windspeed_10m,precipitation,temperature_2m\n2024-07-01T01:00,3,,20.5\n"
    )
    assert deliveries.read_zone_csv(spark, f"{tmp_path}/zones.csv").collect() == [
        (1, "North", 'Dock, "old"')
    ]
    weather_df = deliveries.read_weather_csv(
        spark, {"training": f"{tmp_path}/weather.csv"}
    )
    assert weather_df.collect() == [(0, "training", at(1), 20.5, None, 3.0)]


def test_loaded_json_snapshot_becomes_current(zonecast, workspace, tmp_path):
    features = {
        "zone_id": {
            "dtype": "categorical",
            "count": 4,
            "category_frequencies": {"1": 0.25, "2": 0.75},
        },
        "trip_count": {
            "percentiles": {"50": 1.5},
            "histogram": {"bin_edges": [0, 1, 2], "counts": [0, 4]},
        },
    }
    (tmp_path / "snapshot.json").write_text(
        json.dumps({"metadata": {}, "features": features}, indent=2)
    )
    assert "v1 is current" in zonecast(
        f"load-snapshots --json {tmp_path}/snapshot.json"
    )
    snapshot = workspace.snapshots.load()
    assert snapshot.feature("trip_count").percentiles[3] == 1.5
    assert values(snapshot.probabilities(), "feature", "bucket", "probability") == [
        ("trip_count", 0, 0.0),
        ("trip_count", 1, 1.0),
        ("zone_id", 1, 0.25),
        ("zone_id", 2, 0.75),
    ]
