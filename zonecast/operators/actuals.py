"""Compute ground truth per zone and hour and join it to logged predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from zonecast.functions.clock import Period, floor_hour, hour_number
from zonecast.functions.numeric import finite_or_null, is_finite
from zonecast.operators.lookup import HotKeys, skew_join, estimate_hot_keys
from zonecast.session import repartition_by_row_count, exceeds_core_capacity

LOGGED_PREFIX = "feat_"


def posts_to_actuals(posts: DataFrame) -> DataFrame:
    """Project posts onto the demand store schema, without deduplicating by zone and hour."""
    return posts.select(
        col("zone_id").cast("long"),
        floor_hour("ts").alias("hour_ts"),
        "post_id",
        "trip_count",
        "is_actual",
        lit(1).cast("long").alias("n_posts"),
    )


def newest_actuals(candidates: DataFrame) -> DataFrame:
    """Keep the values with the highest ``post_id`` per zone and hour. A null ``post_id`` ranks lowest."""
    precedence = coalesce("post_id", lit(-(2**63)))
    return candidates.groupBy("zone_id", "hour_ts").agg(
        F.max("post_id").alias("post_id"),
        max_by("trip_count", precedence).alias("trip_count"),
        max_by("is_actual", precedence).alias("is_actual"),
        F.sum("n_posts").alias("n_posts"),
    )


def merged_actuals(runs: DataFrame) -> DataFrame:
    """Merge a few stored outputs of :func:`newest_actuals`, keeping the latest values per zone and hour.

    Each run has one row per zone-hour, so there are no hot keys and map-side aggregation would only waste memory.
    """
    return newest_actuals(
        repartition_by_row_count(runs, runs.count(), "zone_id", "hour_ts")
    )


def current_actuals(posts: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the demand store's state after applying all ``posts``, optionally for a period of whole hours.

    Few posts overwrite another, so map-side aggregation keeps nearly all of a task's input in memory. Very
    large inputs are therefore repartitioned first, unless a hot zone-hour needs that partial aggregation.
    """
    candidates = posts_to_actuals(posts.filter(period.holds("ts")) if period else posts)
    if exceeds_core_capacity(
        posts.sparkSession, n_posts := candidates.count()
    ) and not find_hot_zone_hours(candidates):
        candidates = repartition_by_row_count(candidates, n_posts, "zone_id", "hour_ts")
    return newest_actuals(candidates)


def strip_feature_prefix(predictions: DataFrame) -> DataFrame:
    """Rename logged feature columns to the model's feature names."""
    df = predictions.drop(f"{LOGGED_PREFIX}zone_id")
    return df.toDF(*(name.removeprefix(LOGGED_PREFIX) for name in df.columns))


def normalize_predictions(predictions: DataFrame) -> DataFrame:
    """Add the demand store's join keys, strip the feature prefix and replace non-finite features with null."""
    features = {
        name: finite_or_null(name)
        for name, dtype in predictions.dtypes
        if name.startswith(LOGGED_PREFIX) and dtype == "double"
    }
    join_keys = {
        "zone_id": col("zone_id").cast("long"),
        "hour_ts": floor_hour("target_ts"),
    }
    return strip_feature_prefix(predictions.withColumns({**features, **join_keys}))


def find_hot_zone_hours(df: DataFrame) -> HotKeys:
    """Estimate the hot zone-hour keys of ``df``, so that a job can reuse them across several joins."""
    return estimate_hot_keys(
        df.withColumn("_hour", hour_number("hour_ts")), ["zone_id", "_hour"]
    )


def join_zone_hours(
    df: DataFrame,
    zone_hours: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join ``df`` to a table with one row per ``zone_id`` and ``hour_ts``.

    A hot zone is distributed by hour, and a hot zone-hour is salted. The join key uses the hour number
    rather than the timestamp that adjacent steps group by. This gives the join its own shuffles, so
    adaptive query execution can split any remaining skewed partitions.
    """
    hour_key = hour_number("hour_ts")
    lookup = zone_hours.withColumn("_hour", hour_key).drop("hour_ts")
    return skew_join(
        df.withColumn("_hour", hour_key), lookup, ["zone_id", "_hour"], how, hot, n_rows
    ).drop("_hour")


def attach_actuals(
    predictions: DataFrame, actuals: DataFrame, n_rows: int = 0
) -> DataFrame:
    """Left-join ``trip_count`` and ``is_actual`` to logged predictions by zone and hour. Both are null if unmatched."""
    ground_truth = actuals.select(
        col("zone_id").cast("long"), "hour_ts", "trip_count", "is_actual"
    )
    return join_zone_hours(
        normalize_predictions(predictions), ground_truth, "left", n_rows=n_rows
    )


def is_valid_pair() -> Column:
    """Check that a row from :func:`attach_actuals` has a finite prediction and an observed, finite count."""
    return (
        (col("is_actual") == 1)
        & is_finite("predicted_demand")
        & is_finite("trip_count")
    )


def build_pairs(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Build the *pairs* used by all monitoring and retraining: finite predictions with an observed, finite count."""
    return (
        attach_actuals(predictions, actuals).filter(is_valid_pair()).drop("is_actual")
    )


def build_pairs_for_period(
    predictions: DataFrame, actuals: DataFrame, period: Period
) -> DataFrame:
    """Build pairs for a period of whole hours and drop log metadata. Both sides are filtered before the join."""
    pairs = build_pairs(
        predictions.filter(period.holds("target_ts")),
        actuals.filter(period.holds("hour_ts")),
    )
    return pairs.drop("target_ts", "log_date", "model_name", "model_version")


def _aggregate_by_zone_hour(df: DataFrame, *actual_aggs: Column) -> DataFrame:
    """Aggregate predictions per zone and hour, along with ``actual_aggs``.

    The hour is the first grouping key because this aggregation is sort-based and logs are already nearly in time order.
    """
    log_entry = when(
        col("predicted_demand").isNotNull(), struct("logged_at", "predicted_demand")
    )
    aggregated = df.groupBy("hour_ts", "zone_id").agg(
        count("predicted_demand").alias("n_pairs"),
        F.sum("predicted_demand").alias("sum_predicted"),
        F.min(log_entry)["predicted_demand"].alias("first_predicted"),
        *actual_aggs,
    )
    return aggregated.withColumn("hour", hour_number("hour_ts")).drop("hour_ts")


def aggregate_by_zone_hour(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs to one row per zone and ``hour``, the input to every per-zone check.

    Pre-aggregating prevents skew from hot zones: downstream windows see at most one row per hour.
    ``first_predicted`` is the earliest logged prediction, with ties broken by the lowest value.
    """
    return _aggregate_by_zone_hour(pairs, F.max("trip_count").alias("trip_count"))


def aggregate_predictions_and_posts(
    predictions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Compute the result of :func:`aggregate_by_zone_hour` directly from the prediction log and the posts.

    This avoids a join: one aggregation over the union of both tables sums the predictions and picks the latest post.
    """
    normalized = normalize_predictions(
        predictions.filter(is_finite("predicted_demand"))
    )
    combined = normalized.select(
        "zone_id", "hour_ts", "logged_at", "predicted_demand"
    ).unionByName(posts_to_actuals(posts), allowMissingColumns=True)
    observed_count = when(col("is_actual") == 1, finite_or_null("trip_count"))
    aggregated = _aggregate_by_zone_hour(
        combined, max_by(observed_count, "post_id").alias("trip_count")
    )
    return aggregated.filter("n_pairs > 0 AND trip_count IS NOT NULL")


def count_unmatched_by_day(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count predictions per target date, classifying each unmatched one by the first pairing check it fails."""
    is_observed = col("is_actual") == 1
    return (
        attach_actuals(predictions, actuals)
        .groupBy(col("hour_ts").cast("date").alias("log_date"))
        .agg(
            count("*").alias("n_predictions"),
            count_if(col("is_actual").isNull()).alias("n_no_actual"),
            count_if(~is_observed).alias("n_placeholder"),
            count_if(is_observed & ~is_valid_pair()).alias("n_not_finite"),
            count_if(is_valid_pair()).alias("n_matched"),
        )
    )
