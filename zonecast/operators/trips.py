"""Aggregate raw trips into hourly demand per zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    date_format,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from zonecast.functions.clock import Period, floor_hour, hour_number, hour_start
from zonecast.functions.numeric import any_of, array_literal, exceeds
from zonecast.operators.lookup import broadcast_or_salted_join
from zonecast.operators.timeline import zone_time_window
from zonecast.session import bounded_task_count

PICKUP_TIME = "tpep_pickup_datetime"
PICKUP_ZONE = "pulocationid"
REQUIRED_TRIP_COLUMNS = (PICKUP_TIME, PICKUP_ZONE, "passenger_count", "trip_distance")


def is_valid_trip() -> Column:
    """Check that a trip has a pickup time, a zone and a positive distance, and so counts as demand."""
    return (
        col(PICKUP_TIME).isNotNull()
        & col(PICKUP_ZONE).isNotNull()
        & exceeds("trip_distance", 0)
    )


def compute_trip_quality(trips: DataFrame) -> DataFrame:
    """Count each monthly file's rows by first failed check, plus its valid and out-of-month trips."""
    has_time = col(PICKUP_TIME).isNotNull()
    has_zone = col(PICKUP_ZONE).isNotNull()
    daily_counts = trips.groupBy(
        "file_month", col(PICKUP_TIME).cast("date").alias("pickup_date")
    ).agg(
        count("*").alias("n_rows"),
        count_if(~has_time).alias("n_no_time"),
        count_if(has_time & ~has_zone).alias("n_no_zone"),
        count_if(has_time & has_zone & ~is_valid_trip()).alias("n_bad_distance"),
        count_if(is_valid_trip()).alias("n_valid"),
    )
    is_other_month = date_format("pickup_date", "yyyy-MM") != col("file_month")
    return daily_counts.groupBy("file_month").agg(
        *(F.sum(name).alias(name) for name in daily_counts.columns[2:]),
        F.sum(when(is_other_month, col("n_valid")).otherwise(0)).alias("n_other_month"),
    )


def compute_zone_usage(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Return names and trip counts, including invalid trips, for every zone in the lookup table or the trips."""
    trip_counts = (
        trips.groupBy(col(PICKUP_ZONE).alias("zone_id"))
        .count()
        .filter("zone_id IS NOT NULL")
    )
    return (
        zones.withColumn("zone_id", col("locationid"))
        .join(trip_counts, "zone_id", "full")
        .select(
            "zone_id",
            col("locationid").isNotNull().alias("listed"),
            "borough",
            "zone_name",
            zeroifnull("count").alias("n_trips"),
        )
    )


def with_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``borough`` of each row's zone, or null if the zone is not in the lookup table."""
    return broadcast_or_salted_join(
        df,
        zones.selectExpr("locationid AS zone_id", "borough"),
        zones.count(),
        ["zone_id"],
    )


def count_hourly_trips(trips: DataFrame) -> DataFrame:
    """Count valid trips per ``zone_id`` and ``hour_ts``; hours without trips have no row."""
    pickups = trips.filter(is_valid_trip()).select(
        col(PICKUP_ZONE).cast("long").alias("zone_id"),
        floor_hour(PICKUP_TIME).alias("hour_ts"),
    )
    return pickups.groupBy("zone_id", "hour_ts").agg(count("*").alias("trip_count"))


def count_trips_with_rejects(
    trips: DataFrame, trip_filter: Column, period: Period | None = None
) -> DataFrame:
    """Count trips matching ``trip_filter`` like :func:`count_hourly_trips`, and rejected trips in the same scan.

    Invalid or filtered-out trips are counted in rows with a null zone, one per ``is_valid`` value.
    If ``period`` is given, each zone's trips outside it are grouped into the hour before it starts.
    """
    is_included = is_valid_trip() & trip_filter
    hour = hour_number(PICKUP_TIME)
    if period:
        hour = when(period.holds(PICKUP_TIME), hour).otherwise(period.first - 1)
    keyed_trips = trips.select(
        when(is_included, col(PICKUP_ZONE).cast("long")).alias("zone_id"),
        when(is_included, hour).alias("hour"),
        is_valid_trip().alias("is_valid"),
    )
    counts = keyed_trips.groupBy("zone_id", "hour", "is_valid").agg(
        count("*").alias("trip_count")
    )
    return counts.select(
        "zone_id", hour_start("hour").alias("hour_ts"), "trip_count", "is_valid"
    )


def with_zone_total(counts: DataFrame) -> DataFrame:
    """Add each zone's total trip count. With one row per zone and hour, busy zones do not skew the window."""
    return counts.withColumn(
        "zone_total", F.sum("trip_count").over(Window.partitionBy("zone_id"))
    )


def in_months(time_col: str, months: Sequence[str]) -> Column:
    """Check whether ``time_col`` falls in any of the given ``yyyy-MM`` months."""
    return any_of(Period.of_month(month).holds(time_col) for month in months)


def build_dense_demand(
    counts: DataFrame, months: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Build a zero-filled grid with a row for every hour in ``months`` and every zone in ``counts``.

    Each row is exploded over the missing hours after it, and a zone's first row also over those
    before it. Only the sparse counts are shuffled; the much larger grid is generated within tasks.
    ``hour`` is the hour index and ``month_first`` is the index of the month's first hour.
    ``period`` optionally restricts the grid's hours. The grid size determines the partition count.
    """
    month_bounds = sorted(
        {(month.first, month.last) for month in map(Period.of_month, months)}
    )
    month_ranges = array_literal(
        [{"month_first": first, "month_last": last} for first, last in month_bounds],
        "array<struct<month_first: bigint, month_last: bigint>>",
    )
    grid_period = period or Period.spanning(months)
    n_hours = sum(
        len(range(max(first, grid_period.first), min(last, grid_period.last) + 1))
        for first, last in month_bounds
    )
    (n_zones,) = counts.agg(approx_count_distinct("zone_id")).first()
    counts_by_zone = counts.repartition(
        bounded_task_count(counts.sparkSession, n_zones * n_hours), "zone_id"
    )
    fill_ranges = counts_by_zone.withColumn("hour", hour_number("hour_ts")).select(
        "zone_id",
        "trip_count",
        col("hour").alias("counted"),
        when(lag("hour").over(zone_time_window()).isNotNull(), col("hour")).alias(
            "since"
        ),
        (lead("hour").over(zone_time_window()) - 1).alias("until"),
    )
    first = greatest("since", "month_first", lit(grid_period.first))
    last = least("until", "month_last", lit(grid_period.last))
    return (
        fill_ranges.select("*", inline(month_ranges))
        .filter(first <= last)
        .withColumn("hour", explode(sequence(first, last)))
        .select(
            "zone_id",
            hour_start("hour").alias("hour_ts"),
            when(col("hour") == col("counted"), col("trip_count"))
            .otherwise(0)
            .alias("trip_count"),
            "hour",
            "month_first",
        )
    )
