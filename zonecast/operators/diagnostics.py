"""Diagnostic reports on the stored monitoring history: which checks fire, how often, and for which zones.

The reports expect one row per model and ``as_of``, as returned by the functions in ``records``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    weekday,
    when,
)

from zonecast.config import MonitorConfig
from zonecast.functions.clock import Period, month_start
from zonecast.functions.numeric import any_of, finite_or_null, is_finite
from zonecast.operators.alerts import has_degraded, has_drifted, trigger_fires
from zonecast.operators.records import EVALUATION_KEY
from zonecast.session import checkpoint

FEATURE_CHECKS = ("psi", "null_rate", "correlation")
ZONE_CHECKS = ("bias", "calibration")


def _flag_rate(flag_col: str) -> Column:
    return avg(col(flag_col).cast("int"))


def compute_breach_rates(metrics: DataFrame) -> DataFrame:
    """Compute breach rates and flagged zone counts by check type for each model."""
    return metrics.groupBy("model_id").agg(
        count("*").alias("n_evaluations"),
        _flag_rate("drift_breached").alias("drift_rate"),
        _flag_rate("performance_degraded").alias("degraded_rate"),
        _flag_rate("prediction_variance_breached").alias("variance_rate"),
        *(
            agg_func(f"zones_with_{check}_alert").alias(f"{name}_{check}_zones")
            for check in ZONE_CHECKS
            for name, agg_func in (("mean", avg), ("max", F.max))
        ),
    )


def compute_false_alarms(metrics: DataFrame) -> DataFrame:
    """Compute false alarm (drift without degradation) and miss (degradation without drift) rates per model and month."""
    drifted = col("drift_breached")
    degraded = col("performance_degraded")
    return metrics.groupBy("model_id", month_start("as_of").alias("month_start")).agg(
        count_if(~degraded).alias("n_healthy"),
        count_if(degraded).alias("n_degraded"),
        avg(when(~degraded, drifted.cast("int"))).alias("false_alarm_rate"),
        avg(when(degraded, (~drifted).cast("int"))).alias("miss_rate"),
    )


def summarise_feature_breaches(alerts: DataFrame) -> DataFrame:
    """Return breach counts, trigger counts and first and last breach times per model, check ``kind`` and feature."""
    breach_cols = (
        col(f"breach_details.{check}_breaches").alias(check) for check in FEATURE_CHECKS
    )
    id_cols = [*EVALUATION_KEY, "retrain_trigger_fired"]
    return (
        alerts.select(*id_cols, *breach_cols)
        .unpivot(id_cols, list(FEATURE_CHECKS), "kind", "features")
        .withColumn("feature", explode(array_distinct("features")))
        .filter("feature IS NOT NULL")
        .groupBy("model_id", "kind", "feature")
        .agg(
            count("*").alias("n_breaches"),
            count_if("retrain_trigger_fired").alias("n_fired"),
            F.min("as_of").alias("first_breach"),
            F.max("as_of").alias("last_breach"),
        )
    )


def rank_features_by_psi(metrics: DataFrame) -> DataFrame:
    """Rank each model's features by descending mean PSI, rounded to nine decimals. Ties are broken by name."""
    summaries = [
        struct(
            lit(name.removeprefix("psi__")).alias("feature"),
            count(finite_or_null(name)).alias("n_values"),
            avg(finite_or_null(name)).alias("mean_psi"),
        )
        for name in metrics.columns
        if name.startswith("psi__")
    ]
    rank_window = Window.partitionBy("model_id").orderBy(
        F.round("mean_psi", 9).desc_nulls_last(), "feature"
    )
    return (
        metrics.groupBy("model_id")
        .agg(array(*summaries).alias("summaries"))
        .select("model_id", inline("summaries"))
        .withColumn("psi_rank", row_number().over(rank_window))
    )


def compute_trigger_trend(metrics: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute the trigger rate per model and week (starting Monday), and its mean over the first and last ``weeks`` weeks."""
    day = col("as_of").cast("date")
    weekly = metrics.groupBy(
        "model_id", date_sub(day, weekday(day)).alias("week_start")
    ).agg(
        count("*").alias("n_evaluations"),
        _flag_rate("retrain_trigger_fired").alias("trigger_rate"),
    )
    model_window = Window.partitionBy("model_id")
    week_rank = col("place")
    rate = col("trigger_rate")
    return weekly.withColumns(
        {
            "place": row_number().over(model_window.orderBy("week_start")),
            "n_weeks": count("*").over(model_window),
        }
    ).select(
        *weekly.columns,
        avg(when(week_rank <= weeks, rate))
        .over(model_window)
        .alias(f"first{weeks}_rate"),
        avg(when(week_rank > col("n_weeks") - weeks, rate))
        .over(model_window)
        .alias(f"last{weeks}_rate"),
    )


def compute_monthly_means(metrics: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Average each measure's finite values per model and month. ``measures`` maps output names to input columns."""
    return metrics.groupBy("model_id", month_start("as_of").alias("month_start")).agg(
        count("*").alias("n_evaluations"),
        *(avg(finite_or_null(column)).alias(name) for name, column in measures.items()),
    )


def hours_flagged(alerts: DataFrame, checks: Sequence[str] = ZONE_CHECKS) -> DataFrame:
    """Count the alert records that flag each zone, per model and check ``kind``."""
    breach_cols = (
        col(f"breach_details.zone_{check}_breaches").alias(check) for check in checks
    )
    return (
        alerts.select("model_id", *breach_cols)
        .unpivot("model_id", list(checks), "kind", "zones")
        .select("model_id", "kind", explode(array_distinct("zones")).alias("zone_id"))
        .filter("zone_id IS NOT NULL")
        .groupBy("model_id", "kind", "zone_id")
        .agg(count("*").alias("hours_flagged"))
    )


def _top_n_flagged(flag_counts: DataFrame, top: int) -> DataFrame:
    rank_window = Window.partitionBy("model_id", "kind").orderBy(
        desc("hours_flagged"), "zone_id"
    )
    return flag_counts.withColumn("zone_rank", row_number().over(rank_window)).filter(
        col("zone_rank") <= top
    )


def get_most_flagged_zones(alerts: DataFrame, top: int = 15) -> DataFrame:
    """Return the most frequently flagged zones and the total number of flagged zones per model and check type."""
    flag_counts = checkpoint(hours_flagged(alerts))
    totals = flag_counts.groupBy("model_id", "kind").agg(
        count("*").alias("n_zones_flagged")
    )
    return (
        _top_n_flagged(flag_counts, top)
        .join(totals, ["model_id", "kind"])
        .select(
            "model_id",
            "kind",
            "zone_id",
            "zone_rank",
            "hours_flagged",
            "n_zones_flagged",
        )
    )


def compute_flagged_zone_volume(
    alerts: DataFrame, actuals: DataFrame, top: int = 10
) -> DataFrame:
    """Compute the mean observed demand of the zones most often flagged for bias for each model."""
    top_zones = _top_n_flagged(hours_flagged(alerts, ["bias"]), top).select(
        "model_id", "zone_id", "hours_flagged"
    )
    volume = (
        actuals.filter((col("is_actual") == 1) & is_finite("trip_count"))
        .groupBy("zone_id")
        .agg(count("*").alias("n_hours"), avg("trip_count").alias("avg_trips"))
    )
    return top_zones.join(volume, "zone_id").select(
        *top_zones.columns, "n_hours", "avg_trips"
    )


def summarise_runs(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Summarise hourly evaluations, triggers, retraining attempts and promotions per model."""
    fired = col("retrain_trigger_fired")
    promoted = col("promoted")
    records = alerts.select(*EVALUATION_KEY, fired).unionByName(
        events.select(*EVALUATION_KEY, promoted), allowMissingColumns=True
    )
    return records.groupBy("model_id").agg(
        count(fired).alias("n_evaluations"),
        count_if(fired).alias("n_triggers"),
        count(promoted).alias("n_attempts"),
        count_if(promoted).alias("n_promotions"),
        F.min(when(fired, col("as_of"))).alias("first_trigger"),
        F.max(when(promoted, col("as_of"))).alias("last_promotion"),
    )


def compare_policies(
    metrics: DataFrame, rules: Mapping[str, MonitorConfig]
) -> DataFrame:
    """Count how often each model's retrain trigger would fire under each policy.

    A policy combines a named drift rule with values for ``require_drift`` and ``require_performance``.
    """
    evaluations = metrics.select(
        *EVALUATION_KEY,
        has_degraded().alias("degraded"),
        *(
            has_drifted(config).alias(f"drifted_{name}")
            for name, config in rules.items()
        ),
    )
    outcomes = []
    for name, require_drift, require_performance in product(
        rules, (True, False), (True, False)
    ):
        would_fire = trigger_fires(
            col(f"drifted_{name}"), col("degraded"), require_drift, require_performance
        )
        outcomes.append(
            struct(
                lit(name).alias("rule"),
                lit(require_drift).alias("require_drift"),
                lit(require_performance).alias("require_performance"),
                count("*").alias("n_evaluations"),
                count_if(would_fire).alias("n_fired"),
                F.min(when(would_fire, col("as_of"))).alias("first_fired"),
            )
        )
    return (
        evaluations.groupBy("model_id")
        .agg(array(*outcomes).alias("outcomes"))
        .select("model_id", inline("outcomes"))
    )


def compute_feature_ranges(
    predictions: DataFrame,
    profiles: DataFrame,
    periods: Mapping[str, Period],
    features: Sequence[str],
) -> DataFrame:
    """Compute the min, mean and max of logged features per named period, joined to a snapshot's reference ``profiles``."""
    ranges = []
    for (label, period), name in product(periods.items(), features):
        value = when(period.holds("target_ts"), finite_or_null(name))
        ranges.append(
            struct(
                lit(label).alias("period"),
                lit(name).alias("feature"),
                count(value).alias("n_values"),
                F.min(value).alias("min_value"),
                avg(value).alias("mean_value"),
                F.max(value).alias("max_value"),
            )
        )
    in_any_period = any_of(period.holds("target_ts") for period in periods.values())
    current = (
        predictions.filter(in_any_period)
        .agg(array(*ranges).alias("ranges"))
        .select(inline("ranges"))
    )
    reference = profiles.selectExpr(
        "feature",
        "min_value AS ref_min",
        "mean_value AS ref_mean",
        "max_value AS ref_max",
    )
    return current.join(reference, "feature", "left").select(
        *current.columns, "ref_min", "ref_mean", "ref_max"
    )
