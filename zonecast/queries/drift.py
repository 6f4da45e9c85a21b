"""Queries that measure drift in the feature, zone and target distributions relative to the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import (
    CALENDAR_FEATURES,
    DEFAULTS,
    TARGET,
    WEATHER_FEATURES,
    SnapshotConfig,
)
from zonecast.functions.clock import month_start
from zonecast.operators import drift
from zonecast.operators.histograms import fit_histograms
from zonecast.operators.splits import TRAIN, time_split
from zonecast.operators.trips import with_borough
from zonecast.operators.weather import deduplicate_weather
from zonecast.plans.feature_tables import (
    build_production_history,
    build_training_demand,
)
from zonecast.plans.training import freeze_snapshot, filter_split
from zonecast.queries import features, inputs
from zonecast.queries.inputs import (
    KL_TERM,
    PAIRS_CTE,
    PRODUCTION,
    PSI_TERM,
    REFERENCE_BINS_CTE,
    sql_list,
    sql_long,
)
from zonecast.queries.training import BUILD_REFERENCE_SNAPSHOT_SQL
from zonecast.session import run_concurrently
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import Workspace

_NUMERIC = DEFAULTS.monitor.numeric_features


def _sql_divergence(
    feature_names: Sequence[str], window_hours: int = 720, bins: str = "bins"
) -> str:
    return f"""(
    WITH hourly AS (
        SELECT hour_ts AS as_of, snapshot_tag, feature, bin, count(*) AS n
        FROM ({sql_long("pairs", "hour_ts", feature_names)}) JOIN {bins} USING (feature) WHERE x >= lo AND x < hi GROUP BY ALL
    ),
    windows AS (
        SELECT as_of, snapshot_tag, feature, r, sum(coalesce(n, 0)) OVER (
            PARTITION BY snapshot_tag, feature, bin ORDER BY as_of ROWS {window_hours - 1} PRECEDING) AS n
        FROM (SELECT * FROM hours, {bins} WHERE feature IN ({sql_list(feature_names)}))
        LEFT JOIN hourly USING (as_of, snapshot_tag, feature, bin)
    ),
    shares AS (SELECT *, n / nullif(sum(n) OVER (PARTITION BY as_of, snapshot_tag, feature), 0) AS c FROM windows)
    SELECT as_of, feature, snapshot_tag, {window_hours} AS window_hours, sum(n)::BIGINT AS n_values,
           sum({PSI_TERM}) AS psi, sum({KL_TERM}) AS kl
    FROM shares WHERE c IS NOT NULL GROUP BY as_of, feature, snapshot_tag
)"""


def hourly_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly population stability index (PSI) of each numeric feature over the trailing 30 days.

    The reference is the training distribution in the first snapshot, and PSI above 0.25 is a breach.
    Out-of-range values are assigned to the outermost bins. Empty windows produce no row.
    """
    return drift.compute_feature_psi(
        inputs.pairs(spark, data_dir),
        inputs.load_first_snapshot(spark, data_dir),
        PRODUCTION,
    )


HOURLY_FEATURE_PSI_SQL = f"""
WITH {PAIRS_CTE}, {REFERENCE_BINS_CTE}
SELECT as_of, feature, n_values, psi, psi > 0.25 AS breached FROM {_sql_divergence(_NUMERIC)}
"""


def hourly_zone_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PSI of the zone distribution against training, accounting for missing and unseen zones.

    Each zone in the first snapshot is a bin. Pairs from other zones are counted in ``n_unseen`` and contribute
    only to the denominator of the bin shares.
    """
    return drift.compute_zone_psi(
        inputs.load_zone_hours(spark, data_dir),
        inputs.load_first_snapshot(spark, data_dir),
        PRODUCTION,
    )


HOURLY_ZONE_PSI_SQL = f"""
WITH {PAIRS_CTE},
known AS (
    SELECT zone_id, row_count / nullif(sum(row_count) OVER (), 0) AS r FROM reference_zones WHERE snapshot_tag = 'v1'
),
windows AS (
    SELECT as_of, zone_id, sum(coalesce(n, 0)) OVER (PARTITION BY zone_id ORDER BY as_of ROWS 719 PRECEDING) AS n
    FROM (SELECT * FROM hours, (SELECT zone_id FROM known UNION SELECT zone_id FROM pairs))
    LEFT JOIN (SELECT hour_ts AS as_of, zone_id, count(*) AS n FROM pairs GROUP BY ALL) USING (as_of, zone_id)
),
shares AS (SELECT *, n / nullif(sum(n) OVER (PARTITION BY as_of), 0) AS c FROM windows LEFT JOIN known USING (zone_id))
SELECT as_of, sum(n)::BIGINT AS n_pairs, sum(if(r IS NULL, n, 0))::BIGINT AS n_unseen,
       sum({PSI_TERM}) FILTER (r IS NOT NULL) AS psi, psi > 0.25 AS breached
FROM shares WHERE c IS NOT NULL GROUP BY as_of HAVING count(r) > 0
"""


def hourly_label_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly label drift between actual demand over the trailing 30 days and the training target.

    Uses Kullback-Leibler (KL) divergence from the first snapshot. A value above 0.15 is a breach.
    """
    return drift.label_kl(
        inputs.pairs(spark, data_dir),
        inputs.load_first_snapshot(spark, data_dir),
        PRODUCTION,
    )


HOURLY_LABEL_KL_SQL = f"""
WITH {PAIRS_CTE}, {REFERENCE_BINS_CTE}
SELECT as_of, n_values AS n_pairs, kl AS label_kl, kl > 0.15 AS breached FROM {_sql_divergence([TARGET])}
"""


def hourly_null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's trailing 30-day null rate with its training null rate every hour.

    NaN and infinite values count as null. A rate more than twice the training rate usually indicates a broken
    upstream feed rather than a change in demand.
    """
    return drift.compute_null_rate_drift(
        inputs.pairs(spark, data_dir),
        inputs.load_first_snapshot(spark, data_dir),
        PRODUCTION,
    )


HOURLY_NULL_RATE_DRIFT_SQL = f"""
WITH {PAIRS_CTE},
hourly AS (
    SELECT hour_ts, feature, count(*) AS n, count(*) - count(x) AS n_null
    FROM ({sql_long("pairs", "hour_ts", DEFAULTS.monitor.features)}) GROUP BY ALL
)
SELECT as_of, feature, sum(n_null) / sum(n) AS current_null_rate, null_rate AS reference_null_rate,
       current_null_rate / greatest(null_rate, 1e-4) AS ratio, ratio > 2 AND NOT isnan(ratio) AS breached
FROM hourly JOIN reference_profiles USING (feature)
JOIN hours ON hour_ts <= as_of AND hour_ts > as_of - INTERVAL 720 HOUR
WHERE snapshot_tag = 'v1' GROUP BY as_of, feature, null_rate
"""


def epoch_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feature PSI against the snapshot that was active at each hour.

    A snapshot becomes active after its ``frozen_at``, and its bin edges then apply to the entire window.
    """
    return drift.compute_epoch_psi(
        inputs.pairs(spark, data_dir),
        read_table(spark, data_dir, "reference_profiles"),
        PRODUCTION,
    )


EPOCH_FEATURE_PSI_SQL = f"""
WITH {PAIRS_CTE}, {REFERENCE_BINS_CTE},
in_force AS (
    SELECT as_of, feature, snapshot_tag FROM hours JOIN reference_profiles ON frozen_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, feature ORDER BY frozen_at DESC, snapshot_tag DESC) = 1
)
SELECT as_of, feature, snapshot_tag, n_values, psi, psi > 0.25 AS breached
FROM {_sql_divergence(_NUMERIC, bins="reference_bins")} JOIN in_force USING (as_of, feature, snapshot_tag)
"""


def psi_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's PSI breaches for drift windows of 1, 7 and 30 days.

    Returns one row per month, feature and window size. Short windows cover only part of a weekly or seasonal
    cycle and raise false alarms, so this helps determine the minimum window size.
    """
    pairs = inputs.pairs(spark, data_dir)
    snapshot = inputs.load_first_snapshot(spark, data_dir)
    return drift.compute_window_sensitivity(pairs, snapshot, PRODUCTION, (24, 168, 720))


PSI_WINDOW_SENSITIVITY_SQL = f"""
WITH {PAIRS_CTE}, {REFERENCE_BINS_CTE}
SELECT date_trunc('month', as_of)::DATE AS month_start, feature, window_hours, count(*) AS n_hours,
       avg(psi) AS mean_psi, max(psi) AS max_psi, count(*) FILTER (psi > 0.25) AS n_breached
FROM ({" UNION ALL ".join(f"SELECT * FROM {_sql_divergence(_NUMERIC, window_hours)}" for window_hours in (24, 168, 720))})
GROUP BY ALL
"""


def psi_bin_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly feature PSI by bin to show which value ranges gained or lost share.

    Includes all logged rows, with or without a matching actual. A feature's ``psi_term`` values sum to its PSI.
    """
    histograms = inputs.load_first_snapshot(spark, data_dir).histograms(_NUMERIC)
    logged_inputs = inputs.load_logged_inputs(spark, data_dir).withColumn(
        "month_start", month_start("target_ts")
    )
    return histograms.contributions(
        histograms.count(logged_inputs, ["month_start"]), ["month_start"]
    )


def sql_bin_shares(values_sql: str, by: str, match: str = "feature") -> str:
    """Build SQL for the count ``n``, current share ``c`` and reference share ``r`` per group, feature and bin."""
    return f"""(
    SELECT {by}, feature, bin, r, count(*) FILTER (x >= lo AND x < hi) AS n, n / count(*) AS c
    FROM ({values_sql}) JOIN bins USING ({match}) WHERE isfinite(x) GROUP BY {by}, feature, bin, r
)"""


_LOGGED_MONTH = (
    "date_trunc('month', target_ts)::DATE AS month_start, month(target_ts) AS season"
)
PSI_BIN_CONTRIBUTIONS_SQL = f"""
WITH {REFERENCE_BINS_CTE}
SELECT month_start, feature, bin, n AS n_values, c AS current_share, r AS reference_share, {PSI_TERM} AS psi_term
FROM {sql_bin_shares(sql_long("prediction_log", _LOGGED_MONTH, _NUMERIC, "feat_"), "month_start")}
"""


def seasonal_weather_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather PSI against the same calendar month in training to avoid seasonal false alarms.

    Each month's bins are fitted to the training weather for that calendar month across all years.
    """
    weather = deduplicate_weather(
        read_table(spark, data_dir, "weather_lines"), ["training"]
    )
    return drift.compute_seasonal_psi(
        inputs.load_logged_inputs(spark, data_dir), weather
    )


_LOGGED_WEATHER = sql_long("prediction_log", _LOGGED_MONTH, WEATHER_FEATURES, "feat_")
SEASONAL_WEATHER_PSI_SQL = f"""
WITH weather AS {features.sql_weather("training")},
seen AS (SELECT * FROM ({sql_long("weather", "month(hour_ts) AS season", WEATHER_FEATURES)}) WHERE x IS NOT NULL),
ranges AS (
    SELECT season, feature, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM seen GROUP BY ALL
),
edges AS (
    SELECT season, feature, range AS bin, if(range = 0, '-inf'::DOUBLE, low + range * ((high - low) / 20)) AS lo,
           if(range = 19, 'inf'::DOUBLE, low + (range + 1) * ((high - low) / 20)) AS hi
    FROM ranges, range(20)
),
bins AS (
    SELECT season, feature, bin, lo, hi, count(*) AS n_reference, avg((x >= lo AND x < hi)::INT) AS r
    FROM edges JOIN seen USING (season, feature) GROUP BY ALL
)
SELECT month_start, feature, sum(n)::BIGINT AS n_current, n_reference, sum({PSI_TERM}) AS psi, psi > 0.25 AS breached
FROM {sql_bin_shares(_LOGGED_WEATHER, "month_start, n_reference", "season, feature")}
GROUP BY month_start, feature, n_reference
"""


def production_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift in demand and its history features from raw trips, without a deployed model.

    Bins are fitted to the training split. Breaches are based on PSI for features and KL divergence for demand.
    """
    trips = inputs.trips(spark, data_dir)
    columns = (*DEFAULTS.features.history_columns, TARGET)
    histograms, production_history = run_concurrently(
        spark,
        lambda: fit_histograms(
            filter_split(time_split(build_training_demand(trips)), TRAIN), columns
        ),
        lambda: build_production_history(trips),
    )
    return drift.compute_monthly_drift(production_history, histograms)


_PRODUCTION_VALUES = sql_long(
    "production",
    "date_trunc('month', hour_ts)::DATE AS month_start",
    (*DEFAULTS.features.history_columns, TARGET),
)
PRODUCTION_FEATURE_DRIFT_SQL = f"""
WITH reference_profiles AS (SELECT 'v1' AS snapshot_tag, * FROM ({BUILD_REFERENCE_SNAPSHOT_SQL})), {REFERENCE_BINS_CTE},
production AS {features.PRODUCTION_HISTORY}
SELECT month_start, feature, sum(n)::BIGINT AS n_values, sum({PSI_TERM}) AS psi, sum({KL_TERM}) AS kl,
       if(feature = 'trip_count', kl > 0.15, psi > 0.25) AS breached
FROM {sql_bin_shares(_PRODUCTION_VALUES, "month_start")} GROUP BY month_start, feature
"""


_CATEGORIES = (*CALENDAR_FEATURES, "borough")


def categorical_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PSI of the calendar feature and borough distributions against the training split.

    Reference frequencies are stored with the snapshot and read back. ``n_unseen`` counts current values that
    are absent from the training data, such as a month outside the training period.
    """
    workspace = Workspace.scratch(spark)
    zones = read_table(spark, data_dir, "zone_lookup")
    train = filter_split(
        time_split(features.materialize_training_features(workspace, data_dir)), TRAIN
    )
    settings = replace(
        DEFAULTS, snapshot=SnapshotConfig(categorical_inputs=_CATEGORIES)
    )
    snapshot = freeze_snapshot(workspace, with_borough(train, zones), settings=settings)
    return drift.compute_category_psi(
        with_borough(inputs.pairs(spark, data_dir), zones),
        snapshot,
        _CATEGORIES,
        PRODUCTION,
    )


def _sql_categories(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT hour_ts, '{name}' AS feature, {name}::VARCHAR AS category "
        f"FROM {table} LEFT JOIN zone_lookup ON locationid = zone_id"
        for name in _CATEGORIES
    )


CATEGORICAL_INPUT_DRIFT_SQL = f"""
WITH {PAIRS_CTE},
train AS (SELECT * FROM ({features.sql_time_split(features.BUILD_TRAINING_FEATURES_SQL)}) WHERE split = 'train'),
frozen AS (
    SELECT feature, category, count(*) / (SELECT count(*) FROM train) AS r
    FROM ({_sql_categories("train")}) GROUP BY feature, category
),
counted AS (
    SELECT as_of, feature, category, sum(n) AS n
    FROM (SELECT *, count(*) AS n FROM ({_sql_categories("pairs")}) WHERE category IS NOT NULL GROUP BY ALL)
    JOIN hours ON hour_ts <= as_of AND hour_ts > as_of - INTERVAL 720 HOUR GROUP BY ALL
),
shares AS (
    SELECT as_of, feature, n_values, coalesce(n, 0) AS n_seen, n_seen / n_values AS c, r
    FROM (SELECT as_of, feature, sum(n)::BIGINT AS n_values FROM counted GROUP BY ALL)
    JOIN frozen USING (feature) LEFT JOIN counted USING (as_of, feature, category)
)
SELECT as_of, feature, n_values, (n_values - sum(n_seen))::BIGINT AS n_unseen, sum({PSI_TERM}) AS psi,
       psi > 0.25 AS breached
FROM shares GROUP BY as_of, feature, n_values
"""
