"""Demand tables and model features built from raw trips and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import DEFAULTS, WEATHER_FEATURES
from zonecast.operators.splits import time_split
from zonecast.operators.trips import with_zone_total
from zonecast.plans import feature_tables
from zonecast.queries import inputs
from zonecast.queries.inputs import sql_finite, sql_list
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import Workspace

DEMAND_COLUMNS = ("zone_id", "hour_ts", "trip_count")

VALID_TRIPS = """(
    SELECT file_month, pulocationid AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_ts FROM trip_records
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
      AND trip_distance > 0 AND NOT isnan(trip_distance)
)"""
CALENDAR = """hour(hour_ts)::INT AS hour_of_day, (isodow(hour_ts) - 1)::INT AS day_of_week,
    month(hour_ts)::INT AS month, (isodow(hour_ts) >= 6)::INT AS is_weekend"""


def _sql_history(months: Sequence[str], partition_by: str) -> str:
    return f"""(
    WITH counts AS (
        SELECT zone_id, hour_ts, count(*) AS n FROM {VALID_TRIPS}
        WHERE file_month IN ({sql_list(months)}) AND strftime(hour_ts, '%Y-%m') IN ({sql_list(months)}) GROUP BY ALL
    ),
    month_hours AS (
        SELECT range AS hour_ts FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)
        WHERE strftime(range, '%Y-%m') IN ({sql_list(months)})
    ),
    grid AS (
        SELECT zone_id, hour_ts, coalesce(n, 0) AS trip_count
        FROM (SELECT * FROM (SELECT DISTINCT zone_id FROM counts), month_hours)
        LEFT JOIN counts USING (zone_id, hour_ts)
    )
    SELECT *, (lag(trip_count, 1) OVER w)::DOUBLE AS lag_1h, (lag(trip_count, 24) OVER w)::DOUBLE AS lag_24h,
           (lag(trip_count, 168) OVER w)::DOUBLE AS lag_168h,
           avg(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
           avg(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24h
    FROM grid WINDOW w AS (PARTITION BY {partition_by} ORDER BY hour_ts)
)"""


def sql_weather(*sources: str) -> str:
    """Build SQL that deduplicates weather records from the given sources to one row per hour."""
    return f"""(
    SELECT obs_time AS hour_ts, source_file, {sql_finite(WEATHER_FEATURES)} FROM weather_lines
    WHERE source_file IN ({sql_list(sources)})
    QUALIFY row_number() OVER (PARTITION BY obs_time ORDER BY source_file = 'production', line_id) = 1
)"""


PRODUCTION_HISTORY = _sql_history(DEFAULTS.features.production_months, "zone_id")
TRAINING_HISTORY = f"""(
    SELECT * FROM {_sql_history(DEFAULTS.features.training_months, "zone_id, date_trunc('month', hour_ts)")}
    WHERE lag_168h IS NOT NULL
)"""


def hourly_demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per zone and pickup hour, and add each zone's total.

    A trip is valid if it has a pickup time, a zone and a positive distance. Hours with no trips are omitted.
    Trips are assigned to their pickup hour regardless of the source file's month.
    """
    return with_zone_total(
        feature_tables.count_trips(read_table(spark, data_dir, "trip_records"))
    )


HOURLY_DEMAND_COUNTS_SQL = f"""
SELECT zone_id, hour_ts, count(*) AS trip_count, (sum(count(*)) OVER (PARTITION BY zone_id))::BIGINT AS zone_total
FROM {VALID_TRIPS} GROUP BY zone_id, hour_ts
"""


def materialize_training_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Write the training features to the workspace and return the stored table."""
    trips = inputs.trips(workspace.spark, data_dir)
    weather = read_table(workspace.spark, data_dir, "weather_lines")
    return feature_tables.write_training_features(workspace, trips, weather)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of dense hourly demand and all 13 features for the training months.

    Hours with no trips are zero-filled so that row offsets match time offsets. The months are not contiguous,
    so lags are computed within each month and its first week is dropped as warm-up.
    """
    return materialize_training_features(Workspace.scratch(spark), data_dir)


BUILD_TRAINING_FEATURES_SQL = f"""
SELECT zone_id, hour_ts, trip_count, {CALENDAR}, lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h,
       temperature_2m, precipitation, windspeed_10m
FROM {TRAINING_HISTORY} LEFT JOIN {sql_weather("training")} USING (hour_ts)
"""


def training_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly null rate of each weather column in the training features."""
    return feature_tables.compute_weather_null_rates(
        inputs.trips(spark, data_dir), read_table(spark, data_dir, "weather_lines")
    )


TRAINING_WEATHER_GAPS_SQL = f"""
SELECT date_trunc('month', hour_ts)::DATE AS month_start, count(*) AS n_rows,
       {", ".join(f"avg(({name} IS NULL)::INT) AS {name}_null_share" for name in WEATHER_FEATURES)}
FROM ({BUILD_TRAINING_FEATURES_SQL}) GROUP BY 1
"""


def build_production_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense hourly demand for the production months, joined with weather.

    This is the ground truth for scoring, with one row per hour for every zone that had a trip in those months.
    It is stored separately from the training features to prevent data leakage.
    """
    trips = inputs.trips(spark, data_dir)
    weather = read_table(spark, data_dir, "weather_lines")
    return feature_tables.write_production_demand(
        Workspace.scratch(spark), trips, weather
    )


BUILD_PRODUCTION_DEMAND_SQL = f"""
SELECT zone_id, hour_ts, trip_count, temperature_2m, precipitation, windspeed_10m
FROM {PRODUCTION_HISTORY} LEFT JOIN {sql_weather("production")} USING (hour_ts)
"""


def build_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather records to one row per hour, preferring the training source over production.

    Within a source, the first record is kept as is, even if it contains nulls. Missing hours are not filled.
    """
    return feature_tables.write_weather_cache(
        Workspace.scratch(spark), read_table(spark, data_dir, "weather_lines")
    )


BUILD_WEATHER_CACHE_SQL = f"SELECT * FROM {sql_weather('training', 'production')}"


def contiguous_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means for the production months, across month boundaries.

    Warm-up rows are kept: lags are null until enough history is available, and rolling means use partial
    windows.
    """
    return feature_tables.build_production_history(inputs.trips(spark, data_dir))


CONTIGUOUS_LAG_FEATURES_SQL = f"SELECT * FROM {PRODUCTION_HISTORY}"


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training data by date so that all validation rows come after the training rows.

    Rows outside both date ranges are labelled ``unused``. If the validation range contains less than 5% of the
    rows, the latest 20% are used for validation instead.
    """
    return time_split(
        feature_tables.build_training_demand(inputs.trips(spark, data_dir)).select(
            *DEMAND_COLUMNS
        )
    )


def sql_time_split(source_sql: str) -> str:
    """Build SQL that adds the train/validation ``split`` column to the result of ``source_sql``."""
    return f"""
WITH dated AS (
    SELECT *, CASE WHEN hour_ts <= '2023-05-31' THEN 'train'
                   WHEN hour_ts BETWEEN '2023-06-01' AND '2023-07-31' THEN 'validation' ELSE 'unused' END AS by_date
    FROM ({source_sql})
)
SELECT * EXCLUDE (by_date, n, n_validation),
       CASE WHEN 20 * n_validation >= n THEN by_date
            WHEN row_number() OVER (ORDER BY hour_ts, zone_id) <= 4 * n // 5 THEN 'train'
            ELSE 'validation' END AS split
FROM dated, (SELECT count(*) AS n, count(*) FILTER (by_date = 'validation') AS n_validation FROM dated)
"""


TRAIN_VALIDATION_SPLIT_SQL = sql_time_split(
    f"SELECT zone_id, hour_ts, trip_count FROM {TRAINING_HISTORY}"
)


def chronological_fallback_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split production demand 80/20 chronologically, since it falls outside the validation date range.

    Ties within an hour are broken by zone ID, so the split point is exact and may fall within an hour.
    """
    grid = feature_tables.build_demand_grid(
        inputs.trips(spark, data_dir), DEFAULTS.features.production_months
    )
    return time_split(grid.select(*DEMAND_COLUMNS))


CHRONOLOGICAL_FALLBACK_SPLIT_SQL = sql_time_split(
    f"SELECT zone_id, hour_ts, trip_count FROM {PRODUCTION_HISTORY}"
)
