"""Queries for scoring, the demand store and the prediction log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from zonecast.config import DEFAULTS
from zonecast.functions.clock import Period, timestamp_literal
from zonecast.operators import serving
from zonecast.operators.actuals import (
    strip_feature_prefix,
    posts_to_actuals,
    count_unmatched_by_day,
)
from zonecast.operators.splits import time_split
from zonecast.operators.weather import deduplicate_weather
from zonecast.plans import ingest
from zonecast.plans.feature_tables import build_training_demand
from zonecast.plans.monitoring import build_pairs_and_log_dropped
from zonecast.plans.scoring import score_hours, score_requests
from zonecast.plans.training import train_champion
from zonecast.queries import features, inputs
from zonecast.session import run_concurrently
from zonecast.sources.tables import read_as_delivered, read_table
from zonecast.sources.workspace import Workspace


def _load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_weather(read_table(spark, data_dir, "weather_lines"))


def seed_demand_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the training months' trip counts over the posted counts and return the demand store.

    Scoring requires a week of history, which a new store lacks. ``seeded`` flags the rows derived from
    trip records.
    """
    workspace = Workspace.scratch(spark)
    _, training_demand = run_concurrently(
        spark,
        lambda: workspace.demand.apply_posts(
            read_table(spark, data_dir, "demand_posts")
        ),
        lambda: build_training_demand(inputs.trips(spark, data_dir)),
    )
    ingest.seed_demand(workspace, training_demand)
    return workspace.demand.read().select(
        *features.DEMAND_COLUMNS, "is_actual", isnull("post_id").alias("seeded")
    )


SEED_DEMAND_STORE_SQL = f"""
WITH {inputs.ACTUALS_CTE}, seeds AS {features.TRAINING_HISTORY}
SELECT zone_id, hour_ts, trip_count::DOUBLE AS trip_count, 1 AS is_actual, true AS seeded FROM seeds
UNION ALL
SELECT zone_id, hour_ts, trip_count, is_actual, false FROM actuals ANTI JOIN seeds USING (zone_id, hour_ts)
"""


def upsert_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all posts into the demand store in monthly batches, including late arrivals and corrections.

    Returns one row per zone and hour from the post with the highest ``post_id``, even if that post is a
    placeholder.
    """
    workspace = Workspace.scratch(spark)
    ingest.load_posts(
        workspace, read_as_delivered(spark, data_dir, "demand_posts"), "posts"
    )
    return workspace.demand.read().drop("n_posts")


UPSERT_ACTUALS_SQL = (
    f"WITH {inputs.ACTUALS_CTE} SELECT * EXCLUDE (n_posts) FROM actuals"
)


def score_production_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a champion, score every zone and production hour, and return the resulting prediction log.

    Zone-hours missing a week of history or a weather record are skipped rather than imputed. Zones not
    seen during training are still scored.
    """
    workspace = Workspace.scratch(spark)
    train_champion(
        workspace,
        time_split(features.materialize_training_features(workspace, data_dir)),
    )
    score_hours(
        workspace,
        inputs.trips(spark, data_dir),
        _load_weather(spark, data_dir),
        inputs.PRODUCTION,
    )
    return strip_feature_prefix(workspace.predictions.read()).select(
        "zone_id",
        col("target_ts").alias("hour_ts"),
        *DEFAULTS.features.history_columns,
        "model_version",
        "predicted_demand",
    )


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a champion on the serving data and use it to score the request backlog.

    Returns one row per request and zone that has complete history and a weather record.
    """
    workspace = Workspace.scratch(spark)
    train_champion(
        workspace, time_split(inputs.load_materialized_pairs(spark, data_dir))
    )
    requests = read_table(spark, data_dir, "score_requests")
    return score_requests(
        workspace,
        requests,
        inputs.actuals(spark, data_dir),
        _load_weather(spark, data_dir),
    )


def online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for each requested zone and hour, using only trip counts from earlier hours.

    A request without a zone list defaults to all zones. A zone is included only if the store has every hour
    required by its lags and rolling means, and the target hour has a weather record.
    """
    requests = read_table(spark, data_dir, "score_requests")
    scorable_history = serving.build_scorable_history(
        requests, inputs.actuals(spark, data_dir)
    )
    return serving.build_request_features(
        requests, scorable_history, _load_weather(spark, data_dir)
    )


def _sql_history_lookup(keys_table: str) -> str:
    return f"""
looked_up AS (
    SELECT w.zone_id, w.hour_ts, max(trip_count) FILTER (back = 1) AS lag_1h,
           max(trip_count) FILTER (back = 24) AS lag_24h, max(trip_count) FILTER (back = 168) AS lag_168h,
           if(count(*) FILTER (back <= 3) = 3, avg(trip_count) FILTER (back <= 3), NULL) AS rolling_mean_3h,
           if(count(*) FILTER (back <= 24) = 24, avg(trip_count) FILTER (back <= 24), NULL) AS rolling_mean_24h
    FROM (SELECT *, unnest(generate_series(1, 24) || [168]) AS back
          FROM (SELECT DISTINCT zone_id, hour_ts FROM {keys_table})) w
    JOIN actuals a ON a.zone_id = w.zone_id AND a.hour_ts = w.hour_ts - to_hours(back) AND isfinite(trip_count)
    GROUP BY w.zone_id, w.hour_ts
)"""


_REQUESTED = f"""{inputs.ACTUALS_CTE},
requested AS (
    SELECT request_id, date_trunc('hour', target_ts) AS hour_ts,
           unnest(if(len(zone_ids) > 0, zone_ids, (SELECT list(DISTINCT zone_id) FROM demand_posts))) AS zone_id
    FROM score_requests
),
{_sql_history_lookup("requested")},
scorable AS (SELECT * FROM looked_up WHERE lag_168h IS NOT NULL AND rolling_mean_24h IS NOT NULL),
weather AS {features.sql_weather("training", "production")}"""

ONLINE_FEATURES_SQL = f"""
WITH {_REQUESTED}
SELECT request_id, zone_id, hour_ts, {features.CALENDAR}, lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h,
       temperature_2m, precipitation, windspeed_10m
FROM (SELECT DISTINCT * FROM requested) JOIN scorable USING (zone_id, hour_ts) JOIN weather USING (hour_ts)
"""


def request_scoring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's scorable zones, and its skipped zones by reason.

    Duplicate zones in a request are counted separately. Missing history takes precedence over missing weather.
    """
    requests = read_table(spark, data_dir, "score_requests")
    actuals = inputs.actuals(spark, data_dir)
    scorable_history = serving.build_scorable_history(requests, actuals)
    known_zones = read_table(spark, data_dir, "demand_posts")
    return serving.count_request_outcomes(
        requests, scorable_history, known_zones, _load_weather(spark, data_dir)
    )


REQUEST_SCORING_COUNTS_SQL = f"""
WITH {_REQUESTED},
entries AS (
    SELECT request_id, CASE WHEN lag_1h IS NULL THEN 'history' WHEN source_file IS NULL THEN 'weather'
                            ELSE 'nothing' END AS lacks
    FROM requested LEFT JOIN scorable USING (zone_id, hour_ts) LEFT JOIN weather USING (hour_ts)
    WHERE zone_id IS NOT NULL
)
SELECT request_id, date_trunc('hour', target_ts) AS hour_ts, count(lacks) AS n_requested,
       count(*) FILTER (lacks = 'history') AS n_no_history, count(*) FILTER (lacks = 'weather') AS n_no_weather,
       count(*) FILTER (lacks = 'nothing') AS n_scored
FROM score_requests LEFT JOIN entries USING (request_id) GROUP BY 1, 2
"""


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged lags and rolling means with values recomputed from the corrected history, per day.

    A mismatch means that trip counts were corrected after serving, or that serving and training compute a
    feature differently.
    """
    return serving.compute_serving_skew(
        read_table(spark, data_dir, "prediction_log"), inputs.actuals(spark, data_dir)
    )


TRAINING_SERVING_SKEW_SQL = f"""
WITH {inputs.ACTUALS_CTE},
logged AS (SELECT *, date_trunc('hour', target_ts) AS hour_ts FROM prediction_log),
{_sql_history_lookup("logged")},
differences AS (
    SELECT hour_ts::DATE AS log_date, feature, if(isfinite(l.x), abs(l.x - r.x), NULL) AS difference
    FROM ({inputs.sql_long("logged", "zone_id, hour_ts", DEFAULTS.features.history_columns, "feat_")}) l
    LEFT JOIN ({inputs.sql_long("looked_up", "zone_id, hour_ts", DEFAULTS.features.history_columns)}) r
        USING (zone_id, hour_ts, feature)
)
SELECT log_date, feature, count(*) AS n_rows, count(difference) AS n_compared,
       count(*) FILTER (difference > 1e-6) AS n_different, max(difference) FILTER (difference > 1e-6) AS max_difference
FROM differences GROUP BY ALL
"""


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production hours left to score after a run that stopped on 15 October 2024.

    Scoring resumes after the latest hour that the store had received by then. Earlier gaps are not backfilled.
    """
    posts = read_table(spark, data_dir, "demand_posts").filter(
        col("received_at") < timestamp_literal(datetime(2024, 10, 15))
    )
    return serving.get_remaining_hours(posts_to_actuals(posts), inputs.PRODUCTION)


RESUME_POINT_SQL = """
SELECT range AS hour_ts, last_done, count(*) OVER () AS n_remaining
FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR),
     (SELECT max(date_trunc('hour', ts)) AS last_done FROM demand_posts
      WHERE received_at < '2024-10-15' AND ts >= '2024-07-01')
WHERE last_done IS NULL OR range > last_done
"""


def demand_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each zone's demand history, which cause scoring to skip the zone.

    Returns one row per contiguous range of missing hours between two of the zone's posted hours.
    """
    return serving.find_history_gaps(inputs.actuals(spark, data_dir))


DEMAND_HISTORY_GAPS_SQL = f"""
WITH {inputs.ACTUALS_CTE}
SELECT a.zone_id, a.hour_ts + INTERVAL 1 HOUR AS gap_start, b.hour_ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', a.hour_ts, b.hour_ts) - 1 AS n_hours
FROM actuals a ASOF JOIN actuals b ON a.zone_id = b.zone_id AND a.hour_ts < b.hour_ts WHERE n_hours > 0
"""


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather and demand data coverage, focusing on the warm-up period before the first predictions.

    Returns one row for weather, one for the whole demand store and one per zone. Each has the hourly record
    count overall and for the two weeks before 8 July 2024, and whether the probe hour (7 July 19:00) is present.
    """
    warm_up = Period(datetime(2024, 6, 25), datetime(2024, 7, 8))
    weather_lines = read_table(spark, data_dir, "weather_lines")
    return serving.compute_coverage(
        weather_lines,
        inputs.actuals(spark, data_dir),
        datetime(2024, 7, 7, 19),
        warm_up,
    )


_COVERED = """count(*) AS n_entries, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
    count(*) FILTER (hour_ts = '2024-07-07 19:00:00') > 0 AS has_probe_hour,
    count(*) FILTER (hour_ts >= '2024-06-25' AND hour_ts < '2024-07-08') AS n_in_range"""
COVERAGE_REPORT_SQL = f"""
WITH {inputs.ACTUALS_CTE}
SELECT 'zone' AS scope, zone_id, {_COVERED} FROM actuals GROUP BY zone_id
UNION ALL SELECT 'demand', NULL, {_COVERED} FROM actuals
UNION ALL SELECT 'weather', NULL, {_COVERED} FROM (SELECT DISTINCT obs_time AS hour_ts FROM weather_lines)
"""


def append_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all predictions to a date-partitioned log in monthly batches and report the daily volume.

    Rows are partitioned by target date, so late arrivals land in older partitions. Duplicates are kept.
    """
    workspace = Workspace.scratch(spark)
    ingest.load_predictions(
        workspace, read_table(spark, data_dir, "prediction_log"), "predictions"
    )
    return serving.compute_daily_log_volume(workspace.predictions.read())


APPEND_PREDICTION_LOG_SQL = """
SELECT target_ts::DATE AS log_date, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones,
       count(*) FILTER (logged_at::DATE > target_ts::DATE) AS n_late, max(logged_at) AS last_logged_at
FROM prediction_log GROUP BY 1
"""


def read_prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prediction log partitioned by date and read back the week starting 8 December 2024.

    Only those seven partitions are scanned. Feature column prefixes are stripped, and values are returned
    exactly as logged.
    """
    prediction_log = Workspace.scratch(spark).predictions
    prediction_log.append(read_table(spark, data_dir, "prediction_log"))
    return strip_feature_prefix(
        prediction_log.read(Period(datetime(2024, 12, 8), datetime(2024, 12, 15)))
    ).drop("log_date")


READ_PREDICTION_RANGE_SQL = f"""
SELECT zone_id, target_ts, predicted_demand, model_name, model_version, logged_at,
       {", ".join(f"feat_{name} AS {name}" for name in DEFAULTS.features.numeric_inputs)}
FROM prediction_log WHERE target_ts >= '2024-12-08' AND target_ts < '2024-12-15'
"""


def join_predictions_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join production predictions to their latest actuals to build the pairs for monitoring and retraining.

    A prediction is dropped if its zone and hour has no post, the latest post is a placeholder, or either
    value is non-finite. Duplicate predictions are kept, and duplicate posts do not fan out the join.
    """
    base_columns = (
        "zone_id",
        "hour_ts",
        "logged_at",
        "model_version",
        "predicted_demand",
        "trip_count",
    )
    return build_pairs_and_log_dropped(
        *inputs.load_predictions_and_actuals(spark, data_dir)
    ).select(*base_columns, *DEFAULTS.features.numeric_inputs)


JOIN_PREDICTIONS_ACTUALS_SQL = f"WITH {inputs.PAIRS_CTE} SELECT * FROM pairs"


def unmatched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that monitoring cannot use, by day and reason.

    Each prediction falls into exactly one category: missing actual, placeholder, non-finite value or matched.
    """
    return count_unmatched_by_day(
        read_table(spark, data_dir, "prediction_log"), inputs.actuals(spark, data_dir)
    )


UNMATCHED_PREDICTIONS_SQL = f"""
WITH {inputs.ACTUALS_CTE},
judged AS (
    SELECT target_ts::DATE AS log_date,
           CASE WHEN post_id IS NULL THEN 'absent' WHEN is_actual <> 1 THEN 'placeholder'
                WHEN isfinite(predicted_demand) AND isfinite(trip_count) THEN 'matched' ELSE 'not finite' END AS fate
    FROM prediction_log p LEFT JOIN actuals a ON a.zone_id = p.zone_id AND a.hour_ts = date_trunc('hour', target_ts)
)
SELECT log_date, count(*) AS n_predictions, count(*) FILTER (fate = 'absent') AS n_no_actual,
       count(*) FILTER (fate = 'placeholder') AS n_placeholder, count(*) FILTER (fate = 'not finite') AS n_not_finite,
       count(*) FILTER (fate = 'matched') AS n_matched
FROM judged GROUP BY log_date
"""
