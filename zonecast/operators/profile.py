"""Column profiling and reference snapshots of a model's training data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_format,
    expr,
    get,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from zonecast.config import DEFAULTS, TARGET, ZONE, SnapshotConfig
from zonecast.functions.clock import month_start
from zonecast.functions.numeric import finite_or_null
from zonecast.functions.slots import lookup_by_slot, melt, with_bucket_index
from zonecast.operators.histograms import Histogram, Histograms, equal_width_edges
from zonecast.operators.ordering import with_range_blocks, sum_before
from zonecast.session import checkpoint, create_local_dataframe

NULL_CATEGORY = "__null__"
PROFILE_COLUMNS = (
    "feature",
    "dtype",
    "n_rows",
    "null_count",
    "null_rate",
    "n_unique",
    "mean_value",
    "std_value",
    "min_value",
    "max_value",
    "percentiles",
    "bin_edges",
    "bin_counts",
)


def numeric_profiles(
    rows: DataFrame, features: Sequence[str], config: SnapshotConfig = DEFAULTS.snapshot
) -> DataFrame:
    """Compute counts, moments, exact percentiles and an equal-width histogram of each feature's finite values.

    A single scan aggregates all features into value counts. These are ranked in range-partitioned
    blocks, which gives exact percentiles without sending all of a feature's values to one task.
    """
    value = col("value")
    n = col("n")
    n_bins = config.histogram_bins
    slot_placeholders = rows.sparkSession.range(0, len(features), 1, 1).selectExpr(
        "int(id)", "null", "0"
    )
    value_counts = (
        melt(rows, [], [finite_or_null(name) for name in features])
        .groupBy("slot", "value")
        .agg(F.count("*").alias("n"))
    )
    partitioned_counts = with_range_blocks(
        value_counts.union(slot_placeholders), "slot", "value"
    )

    non_null_count = when(value.isNotNull(), n)
    min_value = F.min("value")
    max_value = F.max("value")
    summary = partitioned_counts.groupBy("slot").agg(
        F.sum(non_null_count).alias("n_values"),
        greatest(
            min_value, least(max_value, F.sum(value * n) / F.sum(non_null_count))
        ).alias("mean_value"),
        F.slice(equal_width_edges(min_value, max_value, n_bins), 2, n_bins - 1).alias(
            "inner_edges"
        ),
    )

    ranked = sum_before(
        partitioned_counts, ["slot"], ["value"], non_null_count, "before"
    ).join(broadcast(summary), "slot")
    n_rows = F.sum("n")
    null_count = F.sum(when(value.isNull(), n))
    squared_deviation = F.sum(n * F.pow(value - col("mean_value"), 2))
    bin_counts = (
        expr(f"sum(if(value IS NOT NULL AND bin = {index}, n, 0))")
        for index in range(n_bins)
    )
    return (
        with_bucket_index(ranked, "bin", "value", col("inner_edges"), n_bins - 1)
        .groupBy("slot", "mean_value")
        .agg(
            lookup_by_slot(features, "string").alias("feature"),
            lit("numeric").alias("dtype"),
            n_rows.alias("n_rows"),
            null_count.alias("null_count"),
            try_divide(null_count, n_rows).alias("null_rate"),
            lit(None).cast("long").alias("n_unique"),
            sqrt(try_divide(squared_deviation, F.sum(non_null_count) - 1)).alias(
                "std_value"
            ),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            when(
                min_value.isNotNull(), array(*map(_percentile, config.percentiles))
            ).alias("percentiles"),
            when(
                min_value.isNotNull(), equal_width_edges(min_value, max_value, n_bins)
            ).alias("bin_edges"),
            when(min_value.isNotNull(), array(*bin_counts)).alias("bin_counts"),
        )
        .select(*PROFILE_COLUMNS)
    )


def _percentile(share: float) -> Column:
    """Return a percentile aggregate that interpolates linearly between the two nearest ranks."""
    position = f"(n_values - 1) * {share!r}D"
    lower, upper = (
        f"max(if(before <= {round_fn}({position}), value, null))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def zone_coverage(rows: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Return per-zone row counts and frequencies, plus a coverage summary, from one scan of two columns."""
    time_bounds = F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias(
        "last_hour"
    )
    zone_months = checkpoint(
        rows.groupBy(ZONE, month_start("hour_ts").alias("month")).agg(
            F.count("*").alias("n"), *time_bounds
        )
    )
    summary = zone_months.agg(
        zeroifnull(F.sum("n")).alias("n_rows"),
        sort_array(collect_set(date_format("month", "yyyy-MM"))).alias("months"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        count_distinct(ZONE).alias("n_zones"),
    ).first()
    counts = zone_months.groupBy(ZONE).agg(F.sum("n").alias("row_count"))
    return (
        counts.withColumn("frequency", col("row_count") / summary.n_rows),
        summary.asDict(),
    )


def with_zone_profile(profiles: DataFrame, n_rows: int, n_zones: int) -> DataFrame:
    """Append the zone column's profile to the numeric profiles. The zone is a key, so it is never null."""
    schema = "feature string, dtype string, n_rows bigint, null_count bigint, null_rate double, n_unique bigint"
    zone_profile = (ZONE, "categorical", n_rows, 0, 0.0 if n_rows else None, n_zones)
    return profiles.unionByName(
        create_local_dataframe(profiles.sparkSession, [zone_profile], schema),
        allowMissingColumns=True,
    )


def category_frequencies(
    rows: DataFrame, features: Sequence[str], null_as: str | None = NULL_CATEGORY
) -> DataFrame:
    """Compute each feature's category frequencies (including null), cardinality and null rate."""
    grouped = rows.groupingSets([[name] for name in features], *features).agg(
        coalesce(*(when(grouping(name) == 0, name) for name in features)).alias(
            "feature"
        ),
        F.count("*").alias("n_rows"),
    )
    counts = grouped.select(
        "feature",
        coalesce(*(col(name).cast("string") for name in features)).alias("category"),
        "n_rows",
    )
    feature_totals = counts.groupBy("feature").agg(
        F.sum("n_rows").alias("total"),
        F.count("category").alias("n_unique"),
        F.sum(when(col("category").isNull(), col("n_rows")).otherwise(0)).alias(
            "n_null"
        ),
    )
    return counts.join(broadcast(feature_totals), "feature").select(
        "feature",
        coalesce("category", lit(null_as)).alias("category"),
        "n_rows",
        (col("n_rows") / col("total")).alias("frequency"),
        "n_unique",
        (col("n_null") / col("total")).alias("null_rate"),
    )


def compute_null_rates(
    rows: DataFrame, group_cols: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and each column's null rate per group."""
    null_rates = (
        avg(isnull(name).cast("int")).alias(f"{name}_null_share") for name in columns
    )
    return rows.groupBy(*group_cols).agg(F.count("*").alias("n_rows"), *null_rates)


def compute_approximate_profiles(
    rows: DataFrame,
    group_col: str,
    features: Sequence[str],
    percentiles: Sequence[float] = DEFAULTS.snapshot.percentiles,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact count, mean and range, plus approximate percentiles, per group and feature.

    Percentiles come from mergeable sketches with a relative rank error of at most ``rank_error``.
    """
    accuracy = int(2 / rank_error)
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            avg(name).alias("mean_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            percentile_approx(name, list(percentiles), accuracy).alias("percentiles"),
        )
        for name in features
    ]
    values = rows.select(
        group_col,
        *(finite_or_null(name).cast("double").alias(name) for name in features),
    )
    profiles = values.groupBy(group_col).agg(array(*feature_stats).alias("profiles"))
    return profiles.select(group_col, inline("profiles")).filter("n_values > 0")


def describe_columns(rows: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Return each column's ordinal, data type, row count, missing count and approximate distinct count.

    Null and NaN values count as missing and are excluded from the distinct count.
    """
    column_stats = []
    for ordinal, (name, dtype) in enumerate(rows.dtypes, start=1):
        value = (
            nanvl(rows[name], lit(None)) if dtype in ("double", "float") else rows[name]
        )
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), sketch_bits)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(dtype).alias("data_type"),
                F.count("*").alias("n_rows"),
                count_if(value.isNull()).alias("n_missing"),
                hll_sketch_estimate(sketch).alias("approx_distinct"),
            )
        )
    return rows.agg(array(*column_stats).alias("reports")).select(inline("reports"))


@dataclass(frozen=True)
class Snapshot:
    """Reference statistics for a model's training data: one profile per feature and row counts per zone.

    ``categories`` holds the :func:`category_frequencies` output for any other categorical inputs.
    """

    tag: str
    profiles: DataFrame
    zones: DataFrame
    categories: DataFrame | None = None

    @classmethod
    def tagged(cls, profiles: DataFrame, zones: DataFrame, tag: str) -> Snapshot:
        """Select a snapshot by tag from tables that contain multiple snapshots."""
        has_tag = col("snapshot_tag") == tag
        return cls(tag, profiles.filter(has_tag), zones.filter(has_tag))

    @cached_property
    def features(self) -> dict[str, Row]:
        """Profile rows keyed by feature name. Safe to collect, as there is only one per model input."""
        return {profile.feature: profile for profile in self.profiles.collect()}

    def feature(self, name: str) -> Row:
        """Return a feature's profile, or raise a ``KeyError`` naming the missing feature."""
        if name not in self.features:
            raise KeyError(
                f"snapshot {self.tag} has no feature {name}; it has {', '.join(sorted(self.features))}"
            )
        return self.features[name]

    def histograms(self, names: Iterable[str]) -> Histograms:
        """Return histograms for the given features, skipping those without a usable one."""
        profiles = (self.features[name] for name in names if name in self.features)
        return Histograms(filter(None, map(Histogram.from_profile, profiles)))

    def zone_shares(self) -> DataFrame:
        """Return each zone's ``share`` of the training rows, or an empty DataFrame if there are none."""
        share = try_divide(
            col("row_count"), self.zones.agg(F.sum("row_count")).scalar()
        )
        return self.zones.select(ZONE, share.alias("share")).filter("share IS NOT NULL")

    def probabilities(self) -> DataFrame:
        """Return the reference probability of each histogram bin and each zone."""
        total = aggregate(
            "bin_counts",
            lit(0).cast("long"),
            lambda acc, count: acc + zeroifnull(count),
        )
        bins = (
            self.profiles.withColumn("total", total)
            .filter((col("feature") != ZONE) & (col("total") != 0))
            .select(
                "feature",
                "bin_edges",
                "total",
                posexplode("bin_counts").alias("bucket", "n"),
            )
            .select(
                "feature",
                col("bucket").cast("long"),
                get("bin_edges", "bucket").alias("lower_edge"),
                get("bin_edges", col("bucket") + 1).alias("upper_edge"),
                (zeroifnull("n") / col("total")).alias("probability"),
            )
        )
        zones = self.zone_shares().select(
            lit(ZONE).alias("feature"),
            col(ZONE).alias("bucket"),
            col("share").alias("probability"),
        )
        return bins.unionByName(zones, allowMissingColumns=True).select(
            lit(self.tag).alias("snapshot_tag"),
            "feature",
            "bucket",
            (col("feature") == TARGET).alias("is_target"),
            "lower_edge",
            "upper_edge",
            "probability",
        )
