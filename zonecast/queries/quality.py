"""Forecast quality queries for served predictions, overall and per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import DEFAULTS
from zonecast.operators import quality
from zonecast.queries import inputs
from zonecast.queries.inputs import PAIRS_CTE, PRODUCTION
from zonecast.sources.tables import read_table


def hourly_rolling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error for each hour over rolling 1-day, 7-day and 30-day windows.

    Returns one row per hour and window size. Errors are null if the window has no prediction-actual pairs.
    """
    hourly_error_sums = quality.compute_error_sums(
        inputs.pairs(spark, data_dir), "hour_ts"
    )
    return quality.compute_rolling_error(
        hourly_error_sums, PRODUCTION, DEFAULTS.monitor.error_hours
    )


HOURLY_ERRORS = """
errors AS (
    SELECT hour_ts, count(*) AS n, sum((predicted_demand - trip_count) ^ 2) AS squared,
           sum(abs(predicted_demand - trip_count)) AS absolute
    FROM pairs GROUP BY hour_ts
)"""
HOURLY_ROLLING_ERROR_SQL = f"""
WITH {PAIRS_CTE}, {HOURLY_ERRORS}
SELECT as_of, window_hours, coalesce(sum(n), 0)::BIGINT AS n_preds, sqrt(sum(squared) / sum(n)) AS rmse,
       sum(absolute) / sum(n) AS mae
FROM (SELECT as_of, unnest([24, 168, 720]) AS window_hours FROM hours)
LEFT JOIN errors ON hour_ts <= as_of AND hour_ts > as_of - to_hours(window_hours) GROUP BY ALL
"""


def zone_bias_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive hours in which each zone's absolute forecast bias exceeds 25%.

    Only hours with at least 5 trips are evaluated, using the earliest logged prediction. A skipped or
    non-breaching hour resets the streak. Alerts fire from the third consecutive breach.
    """
    return quality.compute_bias_streaks(inputs.load_zone_hours(spark, data_dir))


def _sql_streaks(min_actual: int, epoch: str = "0") -> str:
    return f"""(
    WITH judged AS (
        SELECT zone_id, hour_ts, {epoch} AS epoch_start, (predicted_demand - trip_count) / trip_count AS bias_pct,
               abs(bias_pct) > 0.25 AS breached
        FROM pairs WHERE trip_count >= {min_actual}
        QUALIFY row_number() OVER (PARTITION BY zone_id, hour_ts ORDER BY logged_at, predicted_demand) = 1
    ),
    runs AS (
        SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY zone_id, breached ORDER BY hour_ts)) AS run
        FROM judged
    )
    SELECT * EXCLUDE (run),
           if(breached, row_number() OVER (PARTITION BY zone_id, epoch_start, breached, run ORDER BY hour_ts), 0)::INT
               AS streak_hours,
           streak_hours >= 3 AS alert_fired
    FROM runs
)"""


ZONE_BIAS_STREAKS_SQL = (
    f"WITH {PAIRS_CTE} SELECT * EXCLUDE (epoch_start) FROM {_sql_streaks(5)}"
)


def epoch_bias_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bias alerts by zone and champion period.

    Streaks reset at each promotion so that a new model does not inherit its predecessor's streak. Hours
    before the first snapshot are excluded.
    """
    profiles = read_table(spark, data_dir, "reference_profiles")
    return quality.compute_bias_by_epoch(
        inputs.load_zone_hours(spark, data_dir), profiles, PRODUCTION
    )


EPOCH_BIAS_STREAKS_SQL = f"""
WITH {PAIRS_CTE}
SELECT zone_id, epoch_start, count(*) AS n_hours, count(*) FILTER (breached) AS n_breached,
       count(*) FILTER (alert_fired) AS n_alerts, max(streak_hours) AS longest_streak
FROM {_sql_streaks(5, "(SELECT max(frozen_at) FROM reference_profiles WHERE frozen_at < hour_ts)")}
WHERE epoch_start IS NOT NULL GROUP BY ALL
"""


def zone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual demand over the trailing 24 hours for each zone and hour.

    Hourly errors can cancel out in the means, so a calibration error above 10% indicates systematic bias.
    Zones averaging fewer than 5 trips in the window are excluded.
    """
    return quality.calibration(inputs.load_zone_hours(spark, data_dir), PRODUCTION)


def _sql_calibration(min_actual: int) -> str:
    return f"""(
    SELECT zone_id, as_of, count(*) AS n_pairs, avg(predicted_demand) AS mean_predicted, avg(trip_count) AS mean_actual,
           abs(mean_predicted - mean_actual) / mean_actual AS calibration_error, calibration_error > 0.10 AS breached
    FROM pairs JOIN hours ON hour_ts <= as_of AND hour_ts > as_of - INTERVAL 24 HOUR
    GROUP BY zone_id, as_of HAVING mean_actual >= {min_actual}
)"""


ZONE_CALIBRATION_SQL = f"WITH {PAIRS_CTE} SELECT * FROM {_sql_calibration(5)}"


def volume_floor_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's bias and calibration alert counts at minimum demand thresholds of 1 and 5.

    In a low-volume zone, a single trip causes a large relative error. Returns one row per zone and
    threshold to show how much noise the higher threshold removes.
    """
    return quality.compute_floor_sensitivity(
        inputs.load_zone_hours(spark, data_dir), PRODUCTION, (1, 5)
    )


def _sql_floor(min_actual: int) -> str:
    return f"""
SELECT zone_id, {min_actual} AS min_actual, mean_actual, coalesce(alerts, 0) AS bias_alert_hours,
       coalesce(checks, 0) AS calibration_hours, coalesce(breaches, 0) AS calibration_breach_hours
FROM (SELECT zone_id, avg(trip_count) AS mean_actual FROM pairs GROUP BY ALL)
LEFT JOIN (
    SELECT zone_id, count(*) FILTER (alert_fired) AS alerts FROM {_sql_streaks(min_actual)} GROUP BY ALL
) USING (zone_id)
LEFT JOIN (
    SELECT zone_id, count(*) AS checks, count(*) FILTER (breached) AS breaches
    FROM {_sql_calibration(min_actual)} GROUP BY ALL
) USING (zone_id)
"""


VOLUME_FLOOR_SENSITIVITY_SQL = (
    f"WITH {PAIRS_CTE} {_sql_floor(1)} UNION ALL {_sql_floor(5)}"
)


def hourly_prediction_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours where the 24-hour prediction variance is under half or over twice that of the prior month.

    A sharp drop suggests that inputs have become constant; a spike suggests that they are unstable.
    """
    return quality.compute_prediction_variance(
        inputs.pairs(spark, data_dir), PRODUCTION
    )


HOURLY_PREDICTION_VARIANCE_SQL = f"""
WITH {PAIRS_CTE},
spans AS (
    SELECT as_of, count(p) OVER recent > 0 AND count(p) OVER earlier > 0 AS comparable,
           var_samp(p) OVER recent AS now, var_samp(p) OVER earlier AS past
    FROM (SELECT as_of, NULL AS p FROM hours UNION ALL SELECT hour_ts, predicted_demand FROM pairs)
    WINDOW recent AS (ORDER BY as_of RANGE INTERVAL 23 HOUR PRECEDING),
           earlier AS (ORDER BY as_of RANGE BETWEEN INTERVAL 719 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING)
    QUALIFY p IS NULL
)
SELECT as_of, if(comparable, now, NULL) AS current_variance, if(comparable, past, NULL) AS historical_variance,
       comparable AND coalesce(now < past / 2 OR now > past * 2, true) AS breached
FROM spans
"""


def zone_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall, worst-zone and median-zone error for each served model version.

    High-volume zones dominate the overall error, so the median is included to weight all zones equally.
    """
    return quality.summarise_errors(inputs.pairs(spark, data_dir), "model_version")


ZONE_ERROR_SUMMARY_SQL = f"""
WITH {PAIRS_CTE},
errors AS (SELECT model_version, zone_id, predicted_demand - trip_count AS e FROM pairs),
zones AS (
    SELECT model_version, max(rmse) AS worst_zone_rmse, median(rmse) AS median_zone_rmse
    FROM (SELECT model_version, zone_id, sqrt(avg(e * e)) AS rmse FROM errors GROUP BY ALL) GROUP BY ALL
)
SELECT model_version, count(*) AS n_pairs, count(DISTINCT zone_id) AS n_zones, sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) AS mae, worst_zone_rmse, median_zone_rmse
FROM errors JOIN zones USING (model_version) GROUP BY ALL
"""
