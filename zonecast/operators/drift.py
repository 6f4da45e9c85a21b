"""Feature and label drift against a reference snapshot, computed for every evaluation hour in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    try_element_at,
    when,
)

from zonecast.config import DEFAULTS, TARGET, WEATHER_FEATURES, ZONE, MonitorConfig
from zonecast.functions.clock import Period, hour_number, hour_start, month_start
from zonecast.functions.numeric import array_literal, exceeds, finite_or_null, psi_term
from zonecast.functions.slots import lookup_by_slot, melt
from zonecast.operators.epochs import get_active_profiles
from zonecast.operators.histograms import Histogram, Histograms, fit_histograms
from zonecast.operators.profile import Snapshot
from zonecast.operators.timeline import explode_to_windows, compute_rolling_counts
from zonecast.session import repartition_by_row_count, task_count

# Lower bound on the training null rate, so the ratio is defined for features that were never null in training.
MIN_NULL_RATE = 1e-4


def is_psi_breached(config: MonitorConfig) -> Column:
    """Return whether ``psi`` exceeds the threshold for the row's ``feature``."""
    override = try_element_at(
        array_literal(dict(config.psi_overrides), "map<string, double>"), col("feature")
    )
    return exceeds("psi", coalesce(override, lit(config.psi_threshold)))


def _compare_windows(
    hourly: DataFrame,
    histograms: Histograms,
    period: Period,
    window_sizes: Sequence[int],
) -> DataFrame:
    series_keys = ["slot", "window_hours"]
    per_window_size = hourly.withColumn(
        "window_hours", explode(lit(list(window_sizes)))
    )
    n_partitions = min(
        task_count(hourly.sparkSession),
        max(len(histograms.items) * len(window_sizes), 2),
    )
    partitioned = per_window_size.repartition(n_partitions, *series_keys)
    rolling_counts = compute_rolling_counts(
        partitioned, series_keys, histograms.bin_columns, period, "window_hours"
    )
    return histograms.compare(rolling_counts).withColumn("as_of", hour_start("hour"))


def compute_rolling_divergence(
    pairs: DataFrame,
    histograms: Histograms,
    period: Period,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Compute ``n_values``, ``psi`` and ``kl`` per ``as_of``, ``feature`` and ``window_hours``.

    Pairs are aggregated to hourly bin counts before any shuffle; the rolling windows only sum those counts.
    """
    hourly = histograms.count(pairs, ["hour_ts"]).withColumn(
        "hour", hour_number("hour_ts")
    )
    return _compare_windows(hourly, histograms, period, window_sizes)


def compute_feature_psi(
    pairs: DataFrame,
    snapshot: Snapshot,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute the population stability index (PSI) of each monitored numeric feature over the drift window."""
    scores = compute_rolling_divergence(
        pairs,
        snapshot.histograms(config.numeric_features),
        period,
        [config.drift_hours],
    )
    return scores.select(
        "as_of", "feature", "n_values", "psi", is_psi_breached(config).alias("breached")
    )


def label_kl(
    pairs: DataFrame,
    snapshot: Snapshot,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute the KL divergence of actual demand from the training target over the drift window."""
    return compute_rolling_divergence(
        pairs, snapshot.histograms([TARGET]), period, [config.drift_hours]
    ).select(
        "as_of",
        col("n_values").alias("n_pairs"),
        col("kl").alias("label_kl"),
        exceeds("kl", config.label_kl_threshold).alias("breached"),
    )


def _compute_distribution_psi(
    counts: DataFrame,
    shares: DataFrame,
    keys: Sequence[str],
    category_col: str,
    period: Period,
    window_hours: int,
) -> DataFrame:
    """Compute ``n_values``, ``n_unseen`` and ``psi`` per key and evaluation from hourly category counts ``n``.

    Each reference category gets a zero-count row at the first evaluation, so absent categories still contribute.
    Categories without a reference ``share`` only add to the total. The shares grow with the data and are
    shuffled; only the totals, one row per key and evaluation, are broadcast.
    """
    zero_counts = shares.withColumns(
        {"hour": lit(period.first).cast("long"), "n": lit(0)}
    )
    n_changes = 2 * shares.count() * (period.last - period.first + window_hours)
    series = (
        repartition_by_row_count(
            counts.unionByName(zero_counts, allowMissingColumns=True),
            n_changes,
            *keys,
            category_col,
        )
        .withColumn(
            "share", F.max("share").over(Window.partitionBy(*keys, category_col))
        )
        .filter("share IS NOT NULL")
    )
    rolling_counts = compute_rolling_counts(
        series, [*keys, category_col, "share"], ["n"], period, window_hours
    )
    hourly = counts.groupBy(*keys, "hour").agg(F.sum("n").alias("n_values"))
    totals = (
        explode_to_windows(hourly, period, window_hours)
        .groupBy(*keys, "hour")
        .agg(F.sum("n_values").alias("n_values"))
    )
    scores = (
        rolling_counts.join(broadcast(totals), [*keys, "hour"])
        .groupBy(*keys, "hour", "n_values")
        .agg(
            (col("n_values") - F.sum("n")).alias("n_unseen"),
            F.sum(psi_term(col("n") / col("n_values"), col("share"))).alias("psi"),
        )
    )
    return scores.select(
        hour_start("hour").alias("as_of"), *keys, "n_values", "n_unseen", "psi"
    )


def compute_zone_psi(
    zone_hours: DataFrame,
    snapshot: Snapshot,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute the PSI of the zone distribution from pairs aggregated by zone and hour."""
    counts = zone_hours.selectExpr(ZONE, "hour", "n_pairs AS n")
    scores = _compute_distribution_psi(
        counts, snapshot.zone_shares(), [], ZONE, period, config.drift_hours
    )
    breached = exceeds("psi", config.psi_limit(ZONE))
    return scores.withColumnRenamed("n_values", "n_pairs").withColumn(
        "breached", breached
    )


def compute_category_psi(
    pairs: DataFrame,
    snapshot: Snapshot,
    features: Sequence[str],
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute the PSI of categorical features of any data type against the snapshot's categories.

    The snapshot treats null as a category, but current nulls are excluded because the null-rate check covers them.
    """
    as_strings = pairs.select(
        hour_number("hour_ts").alias("hour"),
        *(col(name).cast("string") for name in features),
    )
    values = as_strings.unpivot("hour", list(features), "feature", "category").filter(
        "category IS NOT NULL"
    )
    counts = values.groupBy("feature", "category", "hour").agg(count("*").alias("n"))
    shares = snapshot.categories.selectExpr("feature", "category", "frequency AS share")
    scores = _compute_distribution_psi(
        counts, shares, ["feature"], "category", period, config.drift_hours
    )
    return scores.withColumn("breached", is_psi_breached(config))


def compute_null_rate_drift(
    pairs: DataFrame,
    snapshot: Snapshot,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute the ratio of each monitored feature's null rate over the drift window to its training null rate."""
    features = [name for name in config.features if name in snapshot.features]
    finite_counts = array(*(count(finite_or_null(name)) for name in features)).cast(
        "array<bigint>"
    )
    hourly = (
        pairs.groupBy("hour_ts")
        .agg(count("*").alias("n_pairs"), finite_counts.alias("present"))
        .select(
            hour_number("hour_ts").alias("hour"),
            "n_pairs",
            posexplode("present").alias("slot", "n_present"),
        )
    )
    rolling_counts = compute_rolling_counts(
        hourly, ["slot"], ["n_pairs", "n_present"], period, config.drift_hours
    )
    current_rate = (col("n_pairs") - col("n_present")) / col("n_pairs")
    reference_rate = lookup_by_slot(
        [snapshot.feature(name).null_rate for name in features], "double"
    )
    ratio = current_rate / greatest(reference_rate, lit(MIN_NULL_RATE))
    return rolling_counts.filter("n_pairs > 0").select(
        hour_start("hour").alias("as_of"),
        lookup_by_slot(features, "string").alias("feature"),
        current_rate.alias("current_null_rate"),
        reference_rate.alias("reference_null_rate"),
        ratio.alias("ratio"),
        exceeds(ratio, config.null_ratio_threshold).alias("breached"),
    )


def compute_epoch_psi(
    pairs: DataFrame,
    profiles: DataFrame,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute feature PSI against the profile that was active at each hour.

    In a single pass, each value is binned once per profile whose evaluation windows include it. At
    most one profile per feature and hour of the period is collected to the driver.
    """
    monitored = profiles.filter(col("feature").isin(*config.numeric_features))
    active_profiles = [
        row
        for row in get_active_profiles(monitored, period, ["feature"]).collect()
        if Histogram.from_profile(row)
    ]
    histograms = Histograms(map(Histogram.from_profile, active_profiles))

    hour_ranges = [
        [
            {
                "slot": slot,
                "since": profile.first_hour - config.drift_hours + 1,
                "until": profile.last_hour,
            }
            for slot, profile in enumerate(active_profiles)
            if profile.feature == feature
        ]
        for feature in config.numeric_features
    ]
    values = (
        melt(
            pairs.withColumn("hour", hour_number("hour_ts")),
            ["hour"],
            config.numeric_features,
        )
        .select(
            "hour",
            "value",
            inline(
                lookup_by_slot(
                    hour_ranges, "array<struct<slot:int, since:long, until:long>>"
                )
            ),
        )
        .filter("hour BETWEEN since AND until")
    )
    scores = _compare_windows(
        histograms.count_values(values, ["hour"]),
        histograms,
        period,
        [config.drift_hours],
    )

    def get_profile_field(name: str, data_type: str) -> Column:
        return lookup_by_slot([profile[name] for profile in active_profiles], data_type)

    return scores.filter(
        col("hour").between(
            get_profile_field("first_hour", "long"),
            get_profile_field("last_hour", "long"),
        )
    ).select(
        "as_of",
        "feature",
        get_profile_field("snapshot_tag", "string").alias("snapshot_tag"),
        "n_values",
        "psi",
        is_psi_breached(config).alias("breached"),
    )


def compute_window_sensitivity(
    pairs: DataFrame,
    snapshot: Snapshot,
    period: Period,
    window_sizes: Sequence[int],
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Compute the mean and maximum hourly PSI and the breach count per month, feature and window size."""
    return (
        compute_rolling_divergence(
            pairs, snapshot.histograms(config.numeric_features), period, window_sizes
        )
        .groupBy(month_start("as_of").alias("month_start"), "feature", "window_hours")
        .agg(
            count("*").alias("n_hours"),
            avg("psi").alias("mean_psi"),
            F.max("psi").alias("max_psi"),
            count_if(is_psi_breached(config)).alias("n_breached"),
        )
    )


def compute_monthly_drift(
    rows: DataFrame, histograms: Histograms, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Compute PSI and KL divergence per month of ``hour_ts``. Breaches use KL for the target and PSI for features."""
    counts = histograms.count(
        rows.withColumn("month_start", month_start("hour_ts")), ["month_start"]
    )
    breached = when(col("feature") == TARGET, exceeds("kl", config.label_kl_threshold))
    return histograms.compare(counts).select(
        "month_start",
        "feature",
        "n_values",
        "psi",
        "kl",
        breached.otherwise(is_psi_breached(config)).alias("breached"),
    )


def compute_seasonal_psi(
    logged: DataFrame, weather: DataFrame, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Compute monthly PSI of the logged weather against the same calendar month of the training ``weather``."""
    feature_months = {
        f"{name}_{month}": (name, month)
        for name in WEATHER_FEATURES
        for month in range(1, 13)
    }
    weather_by_month = weather.selectExpr(
        *(
            f"if(month(date(hour_ts)) = {month}, {name}, null) AS {column}"
            for column, (name, month) in feature_months.items()
        )
    )
    fitted = fit_histograms(weather_by_month, list(feature_months)).items
    histograms = Histograms(
        replace(histogram, feature=feature_months[histogram.feature][0])
        for histogram in fitted
    )
    slots = {
        feature_months[histogram.feature]: slot for slot, histogram in enumerate(fitted)
    }
    slots_by_month = [
        [slots.get((name, month)) for month in range(1, 13)]
        for name in WEATHER_FEATURES
    ]

    values = melt(
        logged.withColumn("month_start", month_start("target_ts")),
        ["month_start"],
        WEATHER_FEATURES,
    )
    seasonal_slot = get(
        lookup_by_slot(slots_by_month, "array<int>"), F.month("month_start") - 1
    )
    counts = histograms.count_values(
        values.withColumn("slot", seasonal_slot).dropna(subset="slot"), ["month_start"]
    )
    return histograms.compare(counts).select(
        "month_start",
        "feature",
        col("n_values").alias("n_current"),
        lookup_by_slot(
            [sum(histogram.counts) for histogram in histograms.items], "long"
        ).alias("n_reference"),
        "psi",
        is_psi_breached(config).alias("breached"),
    )
