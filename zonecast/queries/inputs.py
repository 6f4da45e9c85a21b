"""Shared query inputs, with the equivalent SQL CTEs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import DEFAULTS, FIRST_SNAPSHOT_TAG, WEATHER_FEATURES
from zonecast.functions.clock import Period
from zonecast.operators.actuals import (
    current_actuals,
    build_pairs,
    aggregate_predictions_and_posts,
    strip_feature_prefix,
)
from zonecast.operators.profile import Snapshot
from zonecast.operators.records import (
    get_latest_alerts,
    get_latest_events,
    get_latest_metrics,
)
from zonecast.plans.monitoring import load_pairs
from zonecast.sources.tables import read_as_delivered, read_table

PRODUCTION = Period.spanning(DEFAULTS.features.production_months)


def sql_list(values: Iterable[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def sql_finite(columns: Iterable[str], prefix: str = "") -> str:
    """Build a SQL select list that replaces NaN and infinite values with null."""
    return ", ".join(
        f"CASE WHEN isfinite({prefix}{name}) THEN {prefix}{name} END AS {name}"
        for name in columns
    )


def sql_long(
    table: str, id_columns: str, features: Iterable[str], prefix: str = ""
) -> str:
    """Build SQL that unpivots the feature columns into ``feature`` and ``x``, keeping nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS feature, {prefix}{name}::DOUBLE AS x FROM {table}"
        for name in features
    )


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips with their source schema, leaving validation to downstream jobs."""
    return read_as_delivered(spark, data_dir, "trip_records")


def load_logged_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full prediction log with the prefix stripped from its feature columns."""
    return strip_feature_prefix(read_table(spark, data_dir, "prediction_log"))


def predictions(
    spark: SparkSession, data_dir: str, period: Period = PRODUCTION
) -> DataFrame:
    """Load the logged predictions whose target timestamp falls within the period."""
    return read_table(spark, data_dir, "prediction_log").filter(
        period.holds("target_ts")
    )


def actuals(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load the latest posted trip count for each zone and hour."""
    return current_actuals(read_table(spark, data_dir, "demand_posts"), period)


ACTUALS_CTE = """
actuals AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_ts, post_id, trip_count, is_actual,
           count(*) OVER (PARTITION BY zone_id, date_trunc('hour', ts)) AS n_posts
    FROM demand_posts
    QUALIFY row_number() OVER (PARTITION BY zone_id, date_trunc('hour', ts) ORDER BY post_id DESC) = 1
)"""


def load_predictions_and_actuals(
    spark: SparkSession, data_dir: str, period: Period = PRODUCTION
) -> tuple[DataFrame, DataFrame]:
    """Load the predictions and actuals for a period."""
    return predictions(spark, data_dir, period), actuals(spark, data_dir, period)


def pairs(spark: SparkSession, data_dir: str, period: Period = PRODUCTION) -> DataFrame:
    """Join the period's finite predictions to their actuals on zone and hour."""
    return build_pairs(*load_predictions_and_actuals(spark, data_dir, period))


def load_materialized_pairs(
    spark: SparkSession, data_dir: str, period: Period = PRODUCTION
) -> DataFrame:
    """Materialize the period's prediction-actual pairs for jobs that read them more than once."""
    return load_pairs(*load_predictions_and_actuals(spark, data_dir, period), period)


def load_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production prediction-actual pairs, aggregated to one row per zone and hour."""
    posts = read_table(spark, data_dir, "demand_posts").filter(PRODUCTION.holds("ts"))
    return aggregate_predictions_and_posts(predictions(spark, data_dir), posts)


PAIRS_CTE = f"""{ACTUALS_CTE},
pairs AS (
    SELECT p.zone_id, a.hour_ts, logged_at, model_version, predicted_demand, trip_count,
           feat_hour_of_day AS hour_of_day, feat_day_of_week AS day_of_week, feat_month AS month,
           feat_is_weekend AS is_weekend,
           {sql_finite((*DEFAULTS.features.history_columns, *WEATHER_FEATURES), "feat_")}
    FROM prediction_log p JOIN actuals a ON a.zone_id = p.zone_id AND a.hour_ts = date_trunc('hour', p.target_ts)
    WHERE target_ts >= '2024-07-01' AND target_ts < '2025-01-01'
      AND is_actual = 1 AND isfinite(predicted_demand) AND isfinite(trip_count)
),
hours AS (SELECT range AS as_of FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR))"""


def load_first_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Load the reference snapshot of the first champion's training data."""
    profiles, zones = (
        read_table(spark, data_dir, name)
        for name in ("reference_profiles", "reference_zones")
    )
    return Snapshot.tagged(profiles, zones, FIRST_SNAPSHOT_TAG)


REFERENCE_BINS_CTE = """
reference_bins AS (
    SELECT snapshot_tag, feature, (i - 1)::INT AS bin, bin_counts[i] / list_sum(bin_counts) AS r,
           CASE WHEN i = 1 THEN '-inf'::DOUBLE ELSE bin_edges[i] END AS lo,
           CASE WHEN i = len(bin_counts) THEN 'inf'::DOUBLE ELSE bin_edges[i + 1] END AS hi
    FROM reference_profiles, unnest(generate_series(1, len(bin_counts))) t(i)
    WHERE bin_edges IS NOT NULL AND list_sum(bin_counts) > 0
),
bins AS (SELECT * FROM reference_bins WHERE snapshot_tag = 'v1')"""
PSI_TERM = "(greatest(c, 1e-6) - greatest(r, 1e-6)) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))"
KL_TERM = "greatest(c, 1e-6) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))"


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest metric row per model and hour, dropping those superseded by reruns."""
    return get_latest_metrics(read_table(spark, data_dir, "metric_rows"))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest alert record per model and hour, dropping those superseded by reruns."""
    return get_latest_alerts(read_table(spark, data_dir, "alert_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest retraining event per model and hour."""
    return get_latest_events(read_table(spark, data_dir, "retrain_events"))


_LATEST_CTE_TEMPLATE = "{} AS (SELECT * FROM {} QUALIFY row_number() OVER (PARTITION BY model_id, as_of ORDER BY {} DESC) = 1)"
METRICS_CTE = _LATEST_CTE_TEMPLATE.format("metrics", "metric_rows", "write_id")
ALERTS_CTE = _LATEST_CTE_TEMPLATE.format("alerts", "alert_log", "alert_id")
EVENTS_CTE = _LATEST_CTE_TEMPLATE.format("attempts", "retrain_events", "event_id")
