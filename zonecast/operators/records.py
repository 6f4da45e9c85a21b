"""Deduplication of the monitoring history, where rerunning an hour supersedes its earlier record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.operators.ordering import latest_per_key

EVALUATION_KEY = ("model_id", "as_of")


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the most recently written metrics row for each model and hour."""
    return latest_per_key(metrics, EVALUATION_KEY, "write_id")


def get_latest_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the most recently appended alert record for each model and hour."""
    return latest_per_key(alert_log, EVALUATION_KEY, "alert_id")


def get_latest_events(retrain_events: DataFrame) -> DataFrame:
    """Return the most recently appended retraining event for each model and hour."""
    return latest_per_key(retrain_events, EVALUATION_KEY, "event_id")
