"""Forecast quality metrics for prediction-actual pairs: error, bias, calibration and variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    last,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from zonecast.config import DEFAULTS, MonitorConfig, RetrainConfig
from zonecast.functions.clock import Period, hour_number, hour_start
from zonecast.functions.numeric import exceeds, relative_drop
from zonecast.operators.actuals import aggregate_by_zone_hour
from zonecast.operators.epochs import with_epoch
from zonecast.operators.ordering import with_range_blocks, sum_before
from zonecast.operators.timeline import (
    fill_following_hours,
    explode_to_windows,
    zone_time_window,
)


def _error(prediction_col: str = "predicted_demand") -> Column:
    return col(prediction_col) - col("trip_count")


def rmse(prediction_col: str = "predicted_demand") -> Column:
    """Return an aggregate expression for the RMSE of a prediction column against ``trip_count``."""
    return sqrt(avg(_error(prediction_col) * _error(prediction_col)))


def _error_aggregates() -> list[Column]:
    error = _error()
    return [
        F.count("*").alias("n"),
        F.sum(error * error).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
    ]


def compute_error_sums(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and the sums of squared and absolute errors per key.

    The results are additive across hours, zones and batches.
    """
    return pairs.groupBy(*keys).agg(*_error_aggregates())


def _group_by_window(
    hourly_stats: DataFrame, period: Period, window_hours: int
) -> GroupedData:
    """Group hourly rows by evaluation window. A null placeholder row preserves empty windows."""
    exploded = explode_to_windows(
        hourly_stats.withColumn("hour", hour_number("hour_ts")).drop("hour_ts"),
        period,
        window_hours,
    )
    return exploded.unionByName(
        period.spine(hourly_stats.sparkSession), allowMissingColumns=True
    ).groupBy("hour")


def _window_sum_sql(column: str, hours: int) -> str:
    return f"sum({column}) FILTER (WHERE age < {hours})"


def _window_errors(hours: int, suffix: str = "") -> list[Column]:
    n, squared_sum, absolute_sum = (
        _window_sum_sql(name, hours) for name in ("n", "squared", "absolute")
    )
    metrics = {
        "n_preds": f"zeroifnull({n})",
        "rmse": f"sqrt({squared_sum} / {n})",
        "mae": f"{absolute_sum} / {n}",
    }
    return [expr(sql).alias(name + suffix) for name, sql in metrics.items()]


def compute_rolling_error(
    hourly_sums: DataFrame, period: Period, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute RMSE and MAE per evaluation and window size from :func:`compute_error_sums` keyed by ``hour_ts``."""
    window_metrics = [
        struct(lit(hours).alias("window_hours"), *_window_errors(hours))
        for hours in window_sizes
    ]
    evaluations = _group_by_window(hourly_sums, period, max(window_sizes)).agg(
        array(*window_metrics).alias("windows")
    )
    return evaluations.select(hour_start("hour").alias("as_of"), inline("windows"))


def compute_retrain_readiness(
    pairs: DataFrame, period: Period, config: RetrainConfig = DEFAULTS.retrain
) -> DataFrame:
    """Report, per evaluation, whether there are enough rows to retrain and the RMSE a challenger must beat."""
    n_holdout = zeroifnull(expr(_window_sum_sql("n", config.holdout_hours)))
    split_stats = _group_by_window(
        compute_error_sums(pairs, "hour_ts"), period, config.lookback_hours
    ).agg(
        (zeroifnull(F.sum("n")) - n_holdout).alias("n_train"),
        n_holdout.alias("n_holdout"),
        expr(_window_sum_sql("squared", config.holdout_hours)).alias("squared"),
    )
    is_ready = least("n_train", "n_holdout") >= config.min_rows
    status = (
        when(greatest("n_train", "n_holdout") == 0, "no_data")
        .when(is_ready, "ready")
        .otherwise("too_small")
    )
    champion_rmse = when(is_ready, sqrt(try_divide("squared", "n_holdout")))
    return split_stats.select(
        hour_start("hour").alias("as_of"),
        "n_train",
        "n_holdout",
        status.alias("status"),
        champion_rmse.alias("champion_rmse"),
        (champion_rmse * (1 - config.min_improvement)).alias("rmse_to_beat"),
    )


def _moments() -> list[Column]:
    aggregates = {
        "size": F.count,
        "mean": avg,
        "variance": var_pop,
        "lowest": F.min,
        "highest": F.max,
    }
    return [
        aggregate("predicted_demand").alias(name)
        for name, aggregate in aggregates.items()
    ]


def _pooled_variance(name: str, predicate: str) -> list[Column]:
    """Combine the hourly :func:`_moments` matching ``predicate`` into a count and sample variance.

    The between-hour component uses Spark's covariance aggregates, which are mean-centred and so
    avoid the precision loss of raw sums of squares.
    """

    def with_filter(aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE {predicate})"

    count = with_filter("sum(size)")
    grand_mean = f"{with_filter('sum(size * mean)')} / {with_filter('sum(size)')}"
    covariance = f"{with_filter('covar_pop(size * mean, mean)')} - {grand_mean} * {with_filter('covar_pop(size, mean)')}"
    sum_of_squares = f"{with_filter('sum(size * variance)')} + greatest({with_filter('count(size)')} * ({covariance}), 0)"
    variance = f"try_divide(if({with_filter('min(lowest)')} = {with_filter('max(highest)')}, 0, {sum_of_squares}), {count} - 1)"
    return [expr(count).alias(f"n_{name}"), expr(variance).alias(f"{name}_variance")]


def _span_variances(config: MonitorConfig) -> list[Column]:
    is_historical = (
        f"age >= {config.variance_hours} AND age < {config.variance_history_hours}"
    )
    return [
        *_pooled_variance("current", f"age < {config.variance_hours}"),
        *_pooled_variance("historical", is_historical),
    ]


def _with_variance_check(window_stats: DataFrame, config: MonitorConfig) -> DataFrame:
    is_comparable = expr("n_current IS NOT NULL AND n_historical IS NOT NULL")
    current = col("current_variance")
    historical = col("historical_variance")
    within_bounds = current.between(
        historical / config.variance_factor, historical * config.variance_factor
    )
    return window_stats.withColumns(
        {
            "as_of": hour_start("hour"),
            "current_variance": when(is_comparable, current),
            "historical_variance": when(is_comparable, historical),
            "breached": is_comparable & ~coalesce(within_bounds, lit(False)),
        }
    ).drop("hour", "n_current", "n_historical")


def compute_prediction_variance(
    pairs: DataFrame, period: Period, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Compare recent prediction variance with the historical baseline at each evaluation.

    The check is skipped if either window is empty. Otherwise, a window with a single pair has
    undefined variance and counts as a breach.
    """
    hourly_stats = pairs.groupBy("hour_ts").agg(*_moments())
    window_stats = _group_by_window(
        hourly_stats, period, config.variance_history_hours
    ).agg(*_span_variances(config))
    checks = _with_variance_check(window_stats, config)
    return checks.select("as_of", "current_variance", "historical_variance", "breached")


def compute_hourly_quality(pairs: DataFrame) -> DataFrame:
    """Pre-aggregate error sums and prediction moments by ``hour_ts`` for rolling up into any window."""
    return pairs.groupBy("hour_ts").agg(*_error_aggregates(), *_moments())


def compute_overall_quality(
    hourly_stats: DataFrame, period: Period, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Compute the error and variance metric columns from :func:`compute_hourly_quality` output.

    The metrics match those of :func:`compute_rolling_error` and :func:`compute_prediction_variance`.
    """
    error_metrics = [
        metric
        for hours in config.error_hours
        for metric in _window_errors(hours, f"_{hours}h")
    ]
    window_stats = _group_by_window(hourly_stats, period, config.longest_window).agg(
        *error_metrics, *_span_variances(config)
    )
    column_mapping = {
        "current_variance": "prediction_variance_current",
        "breached": "prediction_variance_breached",
    }
    return (
        _with_variance_check(window_stats, config)
        .drop("historical_variance")
        .withColumnsRenamed(column_mapping)
    )


def with_bias(
    zone_hours: DataFrame,
    config: MonitorConfig = DEFAULTS.monitor,
    carried: DataFrame | None = None,
    epoch: Column | None = None,
) -> DataFrame:
    """Add ``bias_pct``, ``breached``, ``streak_hours`` and ``alert_fired``.

    A streak resets when an hour is missing, demand is below the floor, or ``epoch`` changes.
    ``carried`` provides the initial state: each zone's ``streak_hours`` at an ``hour`` before the input.
    """
    if carried is None:
        rows = zone_hours.withColumn("_carried", lit(None).cast("int"))
    else:
        previous_streaks = carried.select(
            "zone_id", "hour", col("streak_hours").alias("_carried")
        )
        rows = zone_hours.unionByName(previous_streaks, allowMissingColumns=True)

    actual = col("trip_count")
    hour = col("hour")
    breached = col("breached")
    bias = when(
        actual >= config.min_actual, try_divide(col("first_predicted") - actual, actual)
    )
    zone_window = zone_time_window()
    continues_streak = lag("breached").over(zone_window) & (
        lag("hour").over(zone_window) == hour - 1
    )
    if epoch is not None:
        continues_streak &= lag(epoch).over(zone_window) == epoch
    streak_start = when(
        ~coalesce(continues_streak, lit(False)), hour - coalesce("_carried", lit(1)) + 1
    )
    streak_length = (
        hour
        - last("_began", ignorenulls=True).over(
            zone_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        + 1
    )
    return (
        rows.withColumns(
            {
                "bias_pct": bias,
                "breached": exceeds(F.abs(bias), config.bias_threshold)
                | col("_carried").isNotNull(),
            }
        )
        .withColumn("_began", streak_start)
        .withColumn(
            "streak_hours", when(breached, streak_length).otherwise(0).cast("int")
        )
        .withColumn("alert_fired", col("streak_hours") >= config.bias_streak_hours)
        .filter("_carried IS NULL")
        .drop("_carried", "_began")
    )


def compute_bias_streaks(
    zone_hours: DataFrame,
    config: MonitorConfig = DEFAULTS.monitor,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Compute the signed bias and running breach streak for each zone-hour that meets the demand floor."""
    return with_bias(
        zone_hours.filter(col("trip_count") >= config.min_actual), config, carried
    ).select(
        "zone_id",
        hour_start("hour").alias("hour_ts"),
        "bias_pct",
        "breached",
        "streak_hours",
        "alert_fired",
    )


def compute_bias_by_epoch(
    zone_hours: DataFrame,
    profiles: DataFrame,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Count bias breaches and alerts per zone and champion epoch, resetting streaks at each promotion."""
    eligible_hours = with_epoch(
        zone_hours.filter(col("trip_count") >= config.min_actual), profiles, period
    )
    return (
        with_bias(eligible_hours, config, epoch=col("epoch_start"))
        .groupBy("zone_id", "epoch_start")
        .agg(
            F.count("*").alias("n_hours"),
            count_if("breached").alias("n_breached"),
            count_if("alert_fired").alias("n_alerts"),
            F.max("streak_hours").alias("longest_streak"),
        )
    )


def with_calibration(
    zone_hours: DataFrame, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Add per-zone rolling means and calibration error for every hour with a non-empty calibration window."""
    preceding_hours = config.calibration_hours - 1
    calibration_window = zone_time_window().rangeBetween(-preceding_hours, 0)
    sums = fill_following_hours(zone_hours, preceding_hours).withColumns(
        {
            "window_pairs": F.sum("n_pairs").over(calibration_window),
            "mean_predicted": F.sum("sum_predicted").over(calibration_window),
            "mean_actual": F.sum(col("n_pairs") * col("trip_count")).over(
                calibration_window
            ),
        }
    )
    means = sums.withColumns(
        {
            name: expr(f"{name} / window_pairs")
            for name in ("mean_predicted", "mean_actual")
        }
    )
    absolute_error = F.abs(col("mean_predicted") - col("mean_actual"))
    return means.withColumn(
        "calibration_error", try_divide(absolute_error, col("mean_actual"))
    )


def is_miscalibrated(config: MonitorConfig) -> Column:
    """Check whether a :func:`with_calibration` row meets the demand floor and exceeds the error threshold."""
    return (col("mean_actual") >= config.min_actual) & exceeds(
        "calibration_error", config.calibration_threshold
    )


def calibration(
    zone_hours: DataFrame, period: Period, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Compute the relative error between mean predicted and mean actual demand per zone and evaluation."""
    return (
        with_calibration(zone_hours, config)
        .filter(period.evaluates("hour") & (col("mean_actual") >= config.min_actual))
        .select(
            "zone_id",
            hour_start("hour").alias("as_of"),
            col("window_pairs").alias("n_pairs"),
            "mean_predicted",
            "mean_actual",
            "calibration_error",
            is_miscalibrated(config).alias("breached"),
        )
    )


def zone_findings(
    pairs: DataFrame,
    period: Period,
    config: MonitorConfig,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Check bias and calibration in one pass per zone. Streaks start with the period or resume from ``carried``."""
    recent_pairs = pairs.filter(
        period.with_lookback(config.calibration_hours).holds("hour_ts")
    )
    calibration_stats = with_calibration(aggregate_by_zone_hour(recent_pairs), config)
    checks = with_bias(
        calibration_stats.filter(period.every(1).evaluates("hour")), config, carried
    )
    return checks.select(
        "zone_id",
        "hour",
        hour_start("hour").alias("as_of"),
        "streak_hours",
        (period.evaluates("hour") & col("alert_fired")).alias("biased"),
        (period.evaluates("hour") & is_miscalibrated(config)).alias("miscalibrated"),
    ).filter("streak_hours > 0 OR miscalibrated")


def compute_floor_sensitivity(
    zone_hours: DataFrame,
    period: Period,
    floors: Sequence[int],
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Count hours with bias alerts, calibration checks and calibration breaches per zone and demand floor."""
    checks = with_calibration(zone_hours, config)
    floor_metrics = []
    for index, floor in enumerate(floors):
        floor_config = replace(config, min_actual=floor)
        checks = with_bias(checks, floor_config).withColumnRenamed(
            "alert_fired", f"alert_{index}"
        )
        floor_metrics.append(
            struct(
                lit(floor).alias("min_actual"),
                try_divide(
                    F.sum(col("n_pairs") * col("trip_count")), F.sum("n_pairs")
                ).alias("mean_actual"),
                count_if(f"alert_{index}").alias("bias_alert_hours"),
                count_if(col("mean_actual") >= floor).alias("calibration_hours"),
                count_if(is_miscalibrated(floor_config)).alias(
                    "calibration_breach_hours"
                ),
            )
        )
    zone_metrics = (
        checks.filter(period.evaluates("hour"))
        .groupBy("zone_id")
        .agg(array(*floor_metrics).alias("outcomes"))
    )
    return zone_metrics.select("zone_id", inline("outcomes"))


def summarise_errors(pairs: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's overall RMSE and MAE, plus the maximum and exact median of its per-zone RMSE.

    Zones are ranked in range-partitioned blocks because the built-in median would send them all to one task.
    """
    zone_errors = compute_error_sums(pairs, group_col, "zone_id").withColumn(
        "zone_rmse", sqrt(col("squared") / col("n"))
    )
    zone_errors = with_range_blocks(zone_errors, group_col, "zone_rmse", "zone_id")
    overall = zone_errors.groupBy(group_col).agg(
        F.sum("n").alias("n_pairs"),
        F.count("*").alias("n_zones"),
        sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
        (F.sum("absolute") / F.sum("n")).alias("mae"),
        F.max("zone_rmse").alias("worst_zone_rmse"),
    )
    ranked = sum_before(
        zone_errors, [group_col], ["zone_rmse", "zone_id"], lit(1), "before"
    )
    median_rows = ranked.join(overall, group_col).filter(
        "abs(2 * before + 1 - n_zones) <= 1"
    )
    return median_rows.groupBy(*overall.columns).agg(
        avg("zone_rmse").alias("median_zone_rmse")
    )


def compare_models(
    holdout: DataFrame, champion_col: str, challenger_col: str, *group_cols: str
) -> DataFrame:
    """Compute champion and challenger RMSE on the same rows, and the challenger's relative improvement."""
    errors = holdout.groupBy(*group_cols).agg(
        F.count("*").alias("n_holdout"),
        rmse(champion_col).alias("champion_rmse"),
        rmse(challenger_col).alias("challenger_rmse"),
    )
    return errors.withColumn(
        "improvement_pct", relative_drop(col("champion_rmse"), col("challenger_rmse"))
    )
