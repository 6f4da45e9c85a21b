"""Serving-time features built from the demand store, with checks for coverage, gaps and skew."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lead,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from zonecast.config import DEFAULTS, WEATHER_FEATURES, FeatureConfig
from zonecast.functions.clock import (
    Period,
    floor_hour,
    hour_number,
    hour_start,
    timestamp_literal,
)
from zonecast.functions.numeric import is_finite
from zonecast.operators.actuals import (
    find_hot_zone_hours,
    join_zone_hours,
    normalize_predictions,
)
from zonecast.operators.features import with_calendar
from zonecast.operators.lookup import HotKeys
from zonecast.operators.timeline import fill_following_hours, zone_time_window
from zonecast.session import materialize, task_count


def build_history_features(
    actuals: DataFrame,
    config: FeatureConfig = DEFAULTS.features,
    complete_only: bool = True,
) -> DataFrame:
    """Build lag and rolling mean features per zone and hour from earlier stored trip counts.

    Placeholder rows count as history; non-finite counts do not. A rolling mean requires a complete
    window, and nothing is imputed. If ``complete_only`` is false, rows with missing features are kept.
    """
    history = actuals.filter(is_finite("trip_count")).select(
        "zone_id", hour_number("hour_ts").alias("hour"), "trip_count"
    )
    min_lag = 1 if config.rolling_spans else min(config.lags)
    padded_history = fill_following_hours(
        history, min_lag if complete_only else max(config.lags)
    )
    padded_history = padded_history.withColumn(
        "or_nan", coalesce("trip_count", lit(math.nan))
    )

    def rolling_mean(window_hours: int) -> Column:
        """Average the preceding hours, or return null if any is missing. A null count makes the sum NaN."""
        total = F.sum("or_nan").over(zone_time_window().rowsBetween(-window_hours, -1))
        is_contiguous = (
            F.lag("hour", window_hours).over(zone_time_window())
            == col("hour") - window_hours
        )
        return when(is_contiguous, nanvl(total, lit(None)) / window_hours)

    features = padded_history.select(
        "zone_id",
        hour_start("hour").alias("hour_ts"),
        *(
            F.max("trip_count")
            .over(zone_time_window().rangeBetween(-lag, -lag))
            .alias(name)
            for name, lag in config.lag_columns.items()
        ),
        *(
            rolling_mean(window_hours).alias(name)
            for name, window_hours in config.rolling_columns.items()
        ),
    )
    return features.dropna(subset=config.history_columns) if complete_only else features


def _normalize_requests(requests: DataFrame) -> DataFrame:
    is_all_zones = col("zone_ids").isNull() | (size("zone_ids") == 0)
    return requests.select(
        "request_id",
        floor_hour("target_ts").alias("hour_ts"),
        "zone_ids",
        is_all_zones.alias("all"),
    )


def build_scorable_history(
    requests: DataFrame, actuals: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Build complete history features around the requested hours.

    Only the lookback hours that the requests need are read. That list is safe to broadcast because
    its size is bounded by the time range, not by the number of requests or zones.
    """
    offsets = sorted(
        {*config.lags, *range(1, max(config.rolling_spans, default=0) + 1)}
    )
    request_offsets = (
        _normalize_requests(requests)
        .select("hour_ts")
        .distinct()
        .withColumn("back", explode(lit(offsets)))
    )
    required_hours = request_offsets.selectExpr(
        "hour_ts - INTERVAL 1 HOUR * back AS hour_ts"
    ).distinct()
    return materialize(
        build_history_features(
            actuals.join(broadcast(required_hours), "hour_ts", "left_semi"), config
        )
    )


def find_hot_request_keys(requests: DataFrame) -> HotKeys:
    """Find hot keys among the zone-hours that requests list explicitly."""
    return find_hot_zone_hours(
        _normalize_requests(requests).withColumn("zone_id", explode("zone_ids"))
    )


def build_request_features(
    requests: DataFrame,
    scorable_history: DataFrame,
    weather: DataFrame,
    config: FeatureConfig = DEFAULTS.features,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build all model inputs for each request and distinct zone with complete history and matching weather.

    ``scorable_history`` comes from :func:`build_scorable_history`. A request without a zone list joins
    to every zone that is scorable at its hour. That join is salted to spread an hour's zones across tasks.
    """
    requests = _normalize_requests(requests)
    with_weather = requests.join(
        weather.select("hour_ts", *WEATHER_FEATURES), "hour_ts"
    )
    requested_zones = with_weather.withColumn(
        "zone_id", explode(array_distinct("zone_ids"))
    ).drop("zone_ids")
    n_salts = task_count(requests.sparkSession)
    all_zone_features = (
        with_weather.filter("all")
        .withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
        .join(
            scorable_history.withColumn("salt", pmod(F.hash("zone_id"), n_salts)),
            ["hour_ts", "salt"],
        )
        .drop("zone_ids", "salt")
    )
    features = join_zone_hours(
        requested_zones, scorable_history, hot=hot_keys
    ).unionByName(all_zone_features)
    return with_calendar(features).select(
        "request_id", "zone_id", "hour_ts", *config.numeric_inputs
    )


def count_request_outcomes(
    requests: DataFrame,
    scorable_history: DataFrame,
    actuals: DataFrame,
    weather: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count each request's zone entries by the first matching outcome: no history, no weather or scored."""
    requests = _normalize_requests(requests)
    scorable_history = scorable_history.select("zone_id", "hour_ts")
    requested_zones = requests.select(
        "request_id", "hour_ts", explode("zone_ids").alias("zone_id")
    )
    matched_zones = join_zone_hours(requested_zones, scorable_history, hot=hot_keys)
    counts_by_request = matched_zones.groupBy("request_id").agg(
        count("*").alias("n_listed_ready")
    )
    counts_by_hour = scorable_history.groupBy("hour_ts").agg(
        count("*").alias("n_all_ready")
    )
    n_zones = actuals.agg(count_distinct("zone_id")).scalar()

    n_requested = when(col("all"), n_zones).otherwise(size(array_compact("zone_ids")))
    n_ready = zeroifnull(
        when(col("all"), col("n_all_ready")).otherwise(col("n_listed_ready"))
    )
    n_scored = when(col("has_weather"), n_ready).otherwise(0)
    return (
        requests.select(
            "request_id", "hour_ts", "all", n_requested.alias("n_requested")
        )
        .join(counts_by_request, "request_id", "left")
        .join(counts_by_hour, "hour_ts", "left")
        .join(
            weather.select("hour_ts", lit(True).alias("has_weather")), "hour_ts", "left"
        )
        .select(
            "request_id",
            "hour_ts",
            "n_requested",
            (col("n_requested") - n_ready).alias("n_no_history"),
            (n_ready - n_scored).alias("n_no_weather"),
            n_scored.alias("n_scored"),
        )
    )


def compute_serving_skew(
    predictions: DataFrame,
    actuals: DataFrame,
    config: FeatureConfig = DEFAULTS.features,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Count mismatches between logged values and those recomputed from the store, per date and history feature."""
    recomputed = build_history_features(
        actuals, config, complete_only=False
    ).withColumnsRenamed({name: f"current_{name}" for name in config.history_columns})
    skew_metrics = []
    for name in config.history_columns:
        difference = F.abs(col(name) - col(f"current_{name}"))
        skew_metrics.append(
            struct(
                lit(name).alias("feature"),
                count("*").alias("n_rows"),
                count(difference).alias("n_compared"),
                count_if(difference > tolerance).alias("n_different"),
                F.max(when(difference > tolerance, difference)).alias("max_difference"),
            )
        )
    return (
        join_zone_hours(normalize_predictions(predictions), recomputed, "left")
        .groupBy(col("hour_ts").cast("date").alias("log_date"))
        .agg(array(*skew_metrics).alias("findings"))
        .select("log_date", inline("findings"))
    )


def find_history_gaps(actuals: DataFrame) -> DataFrame:
    """Find contiguous ranges of missing hours between each zone's stored hours."""
    return (
        actuals.select("zone_id", hour_number("hour_ts").alias("hour"))
        .withColumn("following", lead("hour").over(zone_time_window()))
        .filter("following > hour + 1")
        .select(
            "zone_id",
            hour_start("hour + 1").alias("gap_start"),
            hour_start("following - 1").alias("gap_end"),
            expr("following - hour - 1").alias("n_hours"),
        )
    )


def compute_coverage(
    weather_observations: DataFrame,
    actuals: DataFrame,
    probe_hour: datetime,
    period: Period,
) -> DataFrame:
    """Summarise time coverage for the weather data, the demand store overall and each zone."""
    aggregates = (
        count("hour_ts").alias("n_entries"),
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
        (count_if(col("hour_ts") == timestamp_literal(probe_hour)) > 0).alias(
            "has_probe_hour"
        ),
        count_if(period.holds("hour_ts")).alias("n_in_range"),
    )
    null_zone_id = lit(None).cast("long").alias("zone_id")
    weather = (
        weather_observations.select(col("obs_time").alias("hour_ts"))
        .distinct()
        .agg(null_zone_id, *aggregates)
    )
    zones = actuals.groupBy("zone_id").agg(*aggregates)
    overall = zones.agg(
        null_zone_id,
        zeroifnull(F.sum("n_entries")),
        F.min("first_hour"),
        F.max("last_hour"),
        count_if("has_probe_hour") > 0,
        zeroifnull(F.sum("n_in_range")),
    )
    weather, overall, zones = (
        df.select(lit(scope).alias("scope"), "*")
        for scope, df in (("weather", weather), ("demand", overall), ("zone", zones))
    )
    return weather.union(overall).union(zones)


def get_remaining_hours(stored_hours: DataFrame, period: Period) -> DataFrame:
    """Return the period's hours after the latest ``hour_ts`` stored since its start. Earlier gaps are not backfilled."""
    progress = stored_hours.filter(
        col("hour_ts") >= timestamp_literal(period.start)
    ).agg(F.max("hour_ts").alias("last_done"))
    resume_hour = coalesce(hour_number("last_done") + 1, lit(period.first))
    return (
        progress.filter(resume_hour <= period.last)
        .withColumn("hour", explode(sequence(resume_hour, lit(period.last))))
        .select(
            hour_start("hour").alias("hour_ts"),
            "last_done",
            (period.last + 1 - resume_hour).alias("n_remaining"),
        )
    )


def compute_daily_log_volume(prediction_log: DataFrame) -> DataFrame:
    """Compute row, zone and late-arriving row counts, plus the latest ``logged_at``, per ``log_date``."""
    return prediction_log.groupBy("log_date").agg(
        count("*").alias("n_rows"),
        count_distinct("zone_id").alias("n_zones"),
        count_if(col("logged_at").cast("date") > col("log_date")).alias("n_late"),
        F.max("logged_at").alias("last_logged_at"),
    )
