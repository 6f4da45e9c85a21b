"""Queries that ingest and profile raw data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import WEATHER_FEATURES
from zonecast.operators.profile import category_frequencies, describe_columns
from zonecast.operators.trips import compute_trip_quality, compute_zone_usage
from zonecast.plans.ingest import (
    land_deliveries,
    land_trips,
    land_weather_payloads,
    land_zone_list,
)
from zonecast.queries import inputs
from zonecast.sources.tables import read_as_delivered, read_table
from zonecast.sources.workspace import Workspace

_DELIVERED_MONTHS = ("2025-01", "2025-02", "2025-03", "2025-04")
_TRIP_CATEGORIES = ("pulocationid", "passenger_count")
_LOGGED_CATEGORIES = ("zone_id", "hour_of_day", "day_of_week")


def ingest_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all monthly trip data with column validation and return data quality metrics.

    Returns one row per monthly file. Each invalid trip is counted once, under its first failed check: missing
    pickup time, missing zone, then no positive distance. A spike in any count suggests an upstream change.
    """
    return compute_trip_quality(
        land_trips(Workspace.scratch(spark), inputs.trips(spark, data_dir))
    )


INGEST_TRIP_MONTHS_SQL = """
WITH judged AS (
    SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'time' WHEN pulocationid IS NULL THEN 'zone'
                   WHEN trip_distance > 0 AND NOT isnan(trip_distance) THEN 'none' ELSE 'distance' END AS fault
    FROM trip_records
)
SELECT file_month, count(*) AS n_rows, count(*) FILTER (fault = 'time') AS n_no_time,
       count(*) FILTER (fault = 'zone') AS n_no_zone, count(*) FILTER (fault = 'distance') AS n_bad_distance,
       count(*) FILTER (fault = 'none') AS n_valid,
       count(*) FILTER (fault = 'none' AND strftime(tpep_pickup_datetime, '%Y-%m') <> file_month) AS n_other_month
FROM judged GROUP BY file_month
"""


def ingest_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2025 monthly trip files, normalising their column names and types to a common schema.

    Values that cannot be unambiguously parsed as the expected timestamp or numeric type become null. Files
    missing a required column produce no rows.
    """
    paths_by_month = {
        month: f"{data_dir}/delivery_{month.replace('-', '_')}.parquet"
        for month in _DELIVERED_MONTHS
    }
    return land_deliveries(Workspace.scratch(spark), paths_by_month)


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the zone lookup as CSV and count trips per zone, including zones missing from the lookup.

    Returns one row per zone in either table. Names are read back from the CSV to show that quoting round-trips
    losslessly. ``n_trips`` includes invalid trips.
    """
    zones = land_zone_list(
        Workspace.scratch(spark), read_as_delivered(spark, data_dir, "zone_lookup")
    )
    return compute_zone_usage(zones, read_table(spark, data_dir, "trip_records"))


INGEST_ZONE_LOOKUP_SQL = """
SELECT coalesce(locationid, pulocationid) AS zone_id, locationid IS NOT NULL AS listed, borough, zone_name,
       coalesce(n, 0) AS n_trips
FROM zone_lookup
FULL JOIN (SELECT pulocationid, count(*) AS n FROM trip_records WHERE pulocationid IS NOT NULL GROUP BY 1)
    ON locationid = pulocationid
"""


def ingest_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather archive's JSON payloads into hourly rows, staging them in a CSV file.

    Malformed payloads are rejected entirely and recorded with a reason. In valid payloads, only entries with an
    unparseable timestamp are dropped. Overlapping payloads are not deduplicated.
    """
    return land_weather_payloads(
        Workspace.scratch(spark), read_table(spark, data_dir, "weather_payloads")
    )


_PAYLOAD_ARRAYS = ", ".join(
    f"CASE WHEN json_type(doc, '$.hourly.{name}') = 'ARRAY' THEN json_extract(doc, '$.hourly.{name}[*]') END AS {name}"
    for name in ("time", *WEATHER_FEATURES)
)
INGEST_WEATHER_PAYLOADS_SQL = f"""
WITH documents AS (SELECT payload_id, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_payloads),
arrays AS (SELECT payload_id, {_PAYLOAD_ARRAYS} FROM documents),
positions AS (
    SELECT payload_id, unnest(range(len(time)))::INT AS pos, unnest(time) ->> '$' AS written,
           {", ".join(f"unnest({name})::DOUBLE AS {name}" for name in WEATHER_FEATURES)}
    FROM arrays
    WHERE {" AND ".join(f"len({name}) = len(time)" for name in WEATHER_FEATURES)}
      AND list_bool_and([json_type(v) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                         FOR v IN {" || ".join(WEATHER_FEATURES)}])
)
SELECT payload_id, pos, try_strptime(written, '%Y-%m-%dT%H:%M') AS hour_ts, {", ".join(WEATHER_FEATURES)}
FROM positions WHERE strftime(hour_ts, '%Y-%m-%dT%H:%M') = written
"""


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each pickup zone and passenger count in the raw trips.

    Returns one row per column and value. Nulls are included as the category ``__null__``.
    """
    return category_frequencies(
        read_table(spark, data_dir, "trip_records"), _TRIP_CATEGORIES
    )


def _sql_frequencies(table: str, features: Sequence[str]) -> str:
    count_queries = (
        f"SELECT '{name}' AS feature, {name} AS value, count(*) AS n_rows FROM {table} GROUP BY 2"
        for name in features
    )
    return f"""
SELECT feature, coalesce(value::VARCHAR, '__null__') AS category, n_rows, n_rows / sum(n_rows) OVER f AS frequency,
       count(value) OVER f AS n_unique, sum(if(value IS NULL, n_rows, 0)) OVER f / sum(n_rows) OVER f AS null_rate
FROM ({" UNION ALL ".join(count_queries)}) WINDOW f AS (PARTITION BY feature)
"""


CATEGORICAL_PROFILE_SQL = _sql_frequencies("trip_records", _TRIP_CATEGORIES)


def logged_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone, hour and weekday frequencies in the prediction log to help diagnose drift in those features."""
    return category_frequencies(
        inputs.load_logged_inputs(spark, data_dir), _LOGGED_CATEGORIES
    )


_LOGGED = "(SELECT zone_id, feat_hour_of_day AS hour_of_day, feat_day_of_week AS day_of_week FROM prediction_log)"
LOGGED_CATEGORY_PROFILE_SQL = _sql_frequencies(_LOGGED, _LOGGED_CATEGORIES)


def table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each prediction log column: data type, row count, missing values and approximate distinct count.

    Gives an overview of a table that is too large to inspect manually. It runs in a single scan, and only the
    distinct counts are approximate.
    """
    return describe_columns(read_as_delivered(spark, data_dir, "prediction_log"))
