"""Build the training features, the production demand table and the weather cache."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from zonecast.config import DEFAULTS, WEATHER_FEATURES, FeatureConfig
from zonecast.errors import DataError
from zonecast.functions.clock import Period, month_start, time_of
from zonecast.operators.features import past_warm_up, with_calendar, with_history
from zonecast.operators.profile import compute_null_rates
from zonecast.operators.trips import (
    PICKUP_TIME,
    REQUIRED_TRIP_COLUMNS,
    build_dense_demand,
    in_months,
    count_trips_with_rejects,
    with_zone_total,
)
from zonecast.operators.weather import (
    WEATHER_SOURCES,
    deduplicate_weather,
    join_weather,
)
from zonecast.session import create_local_dataframe, materialize
from zonecast.sources.tables import validate_required_columns
from zonecast.sources.workspace import Workspace

log = logging.getLogger(__name__)


def count_trips(
    trips: DataFrame, months: Sequence[str] | None = None, period: Period | None = None
) -> DataFrame:
    """Count valid trips per zone and hour, optionally restricting both files and pickup times to ``months``.

    Scans the trips once. Logs the number of invalid trips dropped and raises ``DataError`` if none are valid.
    """
    validate_required_columns(
        trips, ("file_month", *REQUIRED_TRIP_COLUMNS), "the trip files"
    )
    trip_filter = lit(True)
    if months is not None:
        trips = trips.filter(col("file_month").isin(*months))
        trip_filter = in_months(PICKUP_TIME, months)
    counts = materialize(
        count_trips_with_rejects(
            trips.select(*REQUIRED_TRIP_COLUMNS), trip_filter, period
        )
    )
    n_trips, n_valid = counts.selectExpr(
        "sum(trip_count)", "sum(trip_count) FILTER (WHERE is_valid)"
    ).first()
    if not n_valid:
        raise DataError("no trip is left after cleaning")
    log.info("dropped %d invalid trips of %d", n_trips - n_valid, n_trips)
    return counts.filter("zone_id IS NOT NULL").drop("is_valid")


def build_demand_grid(
    trips: DataFrame,
    months: Sequence[str],
    min_zone_total: int = 1,
    period: Period | None = None,
) -> DataFrame:
    """Build dense hourly demand for ``months`` from their files, for zones with at least ``min_zone_total`` trips."""
    counts = count_trips(trips, months, period)
    n_dropped_zones = 0
    if min_zone_total > 1:
        counts = with_zone_total(counts)
        has_enough_trips = col("zone_total") >= min_zone_total
        n_dropped_zones = (
            counts.filter(~has_enough_trips).select("zone_id").distinct().count()
        )
        counts = counts.filter(has_enough_trips)
    log.info(
        "dropped %d zones with fewer than %d trips", n_dropped_zones, min_zone_total
    )
    return build_dense_demand(counts, months, period)


def build_training_demand(
    trips: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Build demand for the training months with lags and rolling means, excluding each month's warm-up hours."""
    grid = build_demand_grid(trips, config.training_months, config.min_zone_total)
    return (
        with_history(grid, config, per_month=True)
        .filter(past_warm_up(config))
        .drop("hour", "month_first")
    )


def build_production_history(
    trips: DataFrame,
    config: FeatureConfig = DEFAULTS.features,
    period: Period | None = None,
) -> DataFrame:
    """Build demand for the contiguous production months, with lags and rolling means across month boundaries.

    If ``period`` is given, the hourly counts and grid cover only that period and its feature lookback.
    """
    months = set(config.production_months)
    if sum(len(Period.of_month(month).hours) for month in months) != len(
        Period.spanning(months).hours
    ):
        raise ValueError(
            "lags can cross month ends only if the production months follow one another"
        )
    period = period or Period.spanning(months)
    input_period = period.with_lookback(max(config.lags + config.rolling_spans))
    grid = build_demand_grid(
        trips, config.production_months, config.min_zone_total, input_period
    )
    return (
        with_history(grid, config)
        .filter(period.holds("hour_ts"))
        .drop("hour", "month_first")
    )


def _log_table_stats(table_name: str, table: DataFrame) -> int:
    n_rows, *null_rates = compute_null_rates(table, [], WEATHER_FEATURES).first()
    log.info("wrote %d rows of %s", n_rows, table_name)
    for column, null_rate in zip(WEATHER_FEATURES, null_rates, strict=True):
        log.info("%s is null in %.2f%% of them", column, 100 * (null_rate or 0))
    return n_rows


def write_training_features(
    workspace: Workspace,
    trips: DataFrame,
    raw_weather: DataFrame,
    config: FeatureConfig = DEFAULTS.features,
    batch: str = "",
) -> DataFrame:
    """Overwrite the training table: hourly demand per zone with calendar, history and weather features."""
    weather = deduplicate_weather(raw_weather, ["training"])
    features = join_weather(
        with_calendar(build_training_demand(trips, config)),
        weather,
        config.training_months,
    )
    workspace.training_features.replace(
        features.select("zone_id", "hour_ts", "trip_count", *config.numeric_inputs),
        batch,
    )

    table = workspace.training_features.read()
    hours_per_month = [
        len(Period.of_month(month).hours) for month in set(config.training_months)
    ]
    warm_up_hours = sum(min(hours, max(config.lags)) for hours in hours_per_month)
    n_zones = _log_table_stats("training features", table) // max(
        sum(hours_per_month) - warm_up_hours, 1
    )
    log.info(
        "dropped %d warm-up rows that lack the longest lag", n_zones * warm_up_hours
    )
    return table


def compute_weather_null_rates(
    trips: DataFrame, raw_weather: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Compute the training table's row count and the null rate of each weather feature, per month.

    Weather is city-wide, so both can be derived from the hours and zone count without building the table.
    """
    months = config.training_months
    zone_totals = (
        count_trips(trips, months)
        .groupBy("zone_id")
        .agg(F.sum("trip_count").alias("total"))
    )
    n_zones = zone_totals.filter(col("total") >= config.min_zone_total).count()
    hour_rows = [
        (time_of(hour),)
        for month in set(months)
        for hour in Period.of_month(month).hours[max(config.lags) :]
    ]
    hours = create_local_dataframe(
        trips.sparkSession, hour_rows if n_zones else [], "hour_ts timestamp_ntz"
    )
    hourly_weather = join_weather(
        hours, deduplicate_weather(raw_weather, ["training"]), months
    )
    null_rates = compute_null_rates(
        hourly_weather, [month_start("hour_ts").alias("month_start")], WEATHER_FEATURES
    )
    return null_rates.withColumn("n_rows", col("n_rows") * n_zones)


def write_production_demand(
    workspace: Workspace,
    trips: DataFrame,
    raw_weather: DataFrame,
    config: FeatureConfig = DEFAULTS.features,
) -> DataFrame:
    """Overwrite the production table with dense hourly demand and weather for the production months."""
    grid = build_demand_grid(
        trips, config.production_months, config.min_zone_total
    ).drop("hour", "month_first")
    weather = deduplicate_weather(raw_weather, ["production"])
    workspace.production_demand.replace(
        join_weather(grid, weather, config.production_months)
    )
    table = workspace.production_demand.read()
    _log_table_stats("production demand", table)
    return table


def write_weather_cache(workspace: Workspace, raw_weather: DataFrame) -> DataFrame:
    """Overwrite the weather lookup table used for scoring: one row per hour across both sources, sorted by time."""
    source_counts = raw_weather.agg(
        *(count_if(col("source_file") == source) for source in WEATHER_SOURCES)
    ).first()
    missing_sources = [
        source
        for source, n_rows in zip(WEATHER_SOURCES, source_counts, strict=True)
        if not n_rows
    ]
    if len(missing_sources) == len(WEATHER_SOURCES):
        raise DataError("there is neither training nor production weather")
    for source in missing_sources:
        log.warning("there is no %s weather; the cache will lack its hours", source)
    workspace.weather_cache.replace(deduplicate_weather(raw_weather).orderBy("hour_ts"))
    return workspace.weather_cache.read()
