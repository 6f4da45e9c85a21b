"""Helpers for building small DataFrames from only the values relevant to a test."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.config import ModelConfig, MonitorConfig, RetrainConfig, Settings
from zonecast.functions.clock import Period
from zonecast.operators.actuals import current_actuals
from zonecast.operators.profile import Snapshot
from zonecast.session import create_local_dataframe
from zonecast.sources.files import Folder
from zonecast.sources.schemas import TABLES

START = datetime(2024, 7, 1)
# Use one- or two-day windows and shallow trees so that a few days of data exercise every pipeline step.
FAST_SETTINGS = Settings(
    model=ModelConfig(max_trees=3, max_leaves=8),
    monitor=MonitorConfig(
        drift_hours=48,
        baseline_hours=24,
        error_hours=(6, 48),
        variance_history_hours=48,
    ),
    retrain=RetrainConfig(
        48, 12, min_rows=40, promotion_cooldown_hours=60, attempt_cooldown_hours=18
    ),
)


def at(hour: float) -> datetime:
    return START + timedelta(hours=hour)


def hours(start: int, end: int, step: int = 1) -> Period:
    return Period(at(start), at(end), step)


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(SparkSession.active(), list(rows), schema)


def table(name: str, rows: Iterable[dict], **defaults) -> DataFrame:
    """Build the named input table, using null for columns not set by a row or ``defaults``."""
    columns = StructType.fromDDL(TABLES[name]).names
    return make_df(
        TABLES[name],
        ([{**defaults, **row}.get(column) for column in columns] for row in rows),
    )


def trips(*rows: tuple) -> DataFrame:
    """Build July 2024 trip records from (zone, hour) or (zone, hour, distance) tuples."""
    records = (
        {
            "pulocationid": zone,
            "tpep_pickup_datetime": at(hour),
            "trip_distance": distance[0] if distance else 1.0,
        }
        for zone, hour, *distance in rows
    )
    return table("trip_records", records, file_month="2024-07")


def make_posts_df(*rows: tuple) -> DataFrame:
    """Build demand posts from (post_id, zone, hour, count, is_actual) tuples, each received an hour later."""
    records = (
        (post_id, zone, at(hour), count, is_actual, at(hour + 1))
        for post_id, zone, hour, count, is_actual in rows
    )
    return make_df(TABLES["demand_posts"], records)


def predictions(*rows: tuple) -> DataFrame:
    """Build a prediction log from (zone, hour, predicted) tuples, leaving the feature columns null."""
    records = (
        {"zone_id": zone, "target_ts": at(hour), "predicted_demand": value}
        for zone, hour, value in rows
    )
    return table("prediction_log", records, logged_at=START)


def pairs(*rows: tuple) -> DataFrame:
    """Build prediction-actual pairs from (zone, hour, predicted, actual) tuples."""
    schema = "zone_id long, hour_ts timestamp_ntz, logged_at timestamp_ntz, predicted_demand double, trip_count double"
    return make_df(
        schema,
        (
            (zone, at(hour), START, predicted, actual)
            for zone, hour, predicted, actual in rows
        ),
    )


def snapshot(
    zone_counts: dict[int, int] | None = None,
    null_rate: float = 0.0,
    **histograms: tuple[list, list],
) -> Snapshot:
    """Build a reference snapshot from per-feature (edges, counts) histograms and per-zone training row counts."""
    numeric_profiles = [
        {"feature": name, "bin_edges": edges, "bin_counts": counts}
        for name, (edges, counts) in histograms.items()
    ]
    profiles_df = table(
        "reference_profiles",
        [{"feature": "zone_id"}, *numeric_profiles],
        null_rate=null_rate,
    )
    return Snapshot(
        "v1",
        profiles_df,
        make_df("zone_id bigint, row_count bigint", (zone_counts or {}).items()),
    )


def make_predictions_and_actuals(
    n_hours: int, stale_from: int
) -> tuple[DataFrame, DataFrame]:
    """Build the prediction log and actuals for eight zones, predicting half the demand from hour ``stale_from`` on."""
    rng = random.Random(3)
    prediction_rows = []
    post_rows = []
    for hour in range(n_hours):
        for zone in range(1, 9):
            ts, mean_demand = at(hour), 10 * zone * (1 + 0.2 * math.sin(hour / 4))
            history = [float(round(rng.gauss(mean_demand, 2))) for _ in range(5)]
            features = (
                zone,
                ts.hour,
                ts.weekday(),
                ts.month,
                0,
                *history,
                rng.uniform(5, 25),
                None,
                3.0,
            )
            prediction_rows.append(
                (
                    zone,
                    ts,
                    mean_demand * (0.5 if hour >= stale_from else 1),
                    "demo",
                    "1",
                    ts,
                    *features,
                )
            )
            post_rows.append(
                (
                    len(post_rows),
                    zone,
                    hour,
                    float(round(rng.gauss(mean_demand, 0.5))),
                    1,
                )
            )
    return make_df(TABLES["prediction_log"], prediction_rows), current_actuals(
        make_posts_df(*post_rows)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list, nulls first: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


@contextmanager
def stopped_before_publishing(path_part: str, after: int = 0):
    """Allow ``after`` publishes to paths containing ``path_part``, then fail the next and expect the block to raise."""
    original_write_text = Folder.write_text
    published = []

    def write_or_fail(folder: Folder, name: str, text: str) -> None:
        if path_part in folder.path:
            if len(published) >= after:
                raise OSError("stopped by the test")
            published.append(name)
        original_write_text(folder, name, text)

    with patch.object(Folder, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
