"""Queries that train the initial champion model and snapshot its training data distribution."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import DEFAULTS, TARGET
from zonecast.operators.profile import PROFILE_COLUMNS, compute_approximate_profiles
from zonecast.operators.splits import TRAIN, VALIDATION, time_split
from zonecast.plans.training import (
    build_offline,
    freeze_snapshot,
    filter_split,
    train_champion,
)
from zonecast.queries import inputs
from zonecast.queries.features import (
    BUILD_TRAINING_FEATURES_SQL,
    DEMAND_COLUMNS,
    sql_time_split,
    materialize_training_features,
)
from zonecast.session import create_local_dataframe
from zonecast.sources.tables import read_as_delivered, read_table
from zonecast.sources.workspace import Workspace

# Slower than the default, but a single non-improving iteration does not trigger early stopping.
PATIENT_MODEL = replace(DEFAULTS.model, patience=30, input_share=0.8)


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the champion, then reload it and return its validation set predictions.

    The model uses gradient-boosted regression trees with early stopping on validation error. It is saved
    with overall, worst-zone and median-zone error metrics.
    """
    workspace = Workspace.scratch(spark)
    split_df = time_split(materialize_training_features(workspace, data_dir))
    train_champion(workspace, split_df)
    _, champion = workspace.registry.load_champion()
    return champion.predict(filter_split(split_df, VALIDATION)).select(
        *DEMAND_COLUMNS, "predicted_demand"
    )


def train_to_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a champion with an early stopping patience of 30 iterations and return its learning curve.

    The model is truncated to its best iteration and saved with overall and per-zone error metrics.
    """
    workspace = Workspace.scratch(spark)
    split_df = time_split(materialize_training_features(workspace, data_dir))
    version = train_champion(
        workspace, split_df, replace(DEFAULTS, model=PATIENT_MODEL)
    )
    model = workspace.registry.load(version)
    metrics = workspace.registry.metrics(version)
    split_sizes = (filter_split(split_df, TRAIN).count(), metrics["n_validation"])
    best_iter = metrics["best_iteration"]
    rows = [
        (iteration, *split_sizes, *errors, iteration == best_iter)
        for iteration, errors in enumerate(model.curve, start=1)
    ]
    schema = "iteration int, n_train bigint, n_validation bigint, train_rmse double, val_rmse double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)


def build_reference_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every model feature and the target on the training set and save the reference snapshot.

    Returns one row per feature with counts, moments, exact percentiles and 20 equal-width bins. The zone
    is categorical, so it has frequencies instead, which are stored alongside the profile.
    """
    workspace = Workspace.scratch(spark)
    train_df = filter_split(
        time_split(materialize_training_features(workspace, data_dir)), TRAIN
    )
    return freeze_snapshot(workspace, train_df).profiles.select(*PROFILE_COLUMNS)


def sql_profile(source_sql: str) -> str:
    """Build SQL that computes the snapshot profile of the rows returned by ``source_sql``."""
    numeric_cols = (*DEFAULTS.features.numeric_inputs, TARGET)
    return f"""
WITH profiled AS ({source_sql}),
long AS ({inputs.sql_long("profiled", "hour_ts", numeric_cols)}),
summary AS (
    SELECT feature, count(*) AS n_rows, count(*) - count(x) AS null_count, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
           quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS percentiles,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM long GROUP BY feature
),
edged AS (
    SELECT *, CASE WHEN lo IS NOT NULL THEN [lo + i * ((hi - lo) / 20) FOR i IN range(20)] || [hi] END AS bin_edges
    FROM summary
),
counted AS (
    SELECT feature, i, count(*) FILTER (x >= bin_edges[i] AND (x < bin_edges[i + 1] OR i = 20)) AS n
    FROM edged JOIN long USING (feature), generate_series(1, 20) t(i) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, 'numeric' AS dtype, n_rows, null_count, null_count / n_rows AS null_rate, NULL::BIGINT AS n_unique,
       mean_value, std_value, min_value, max_value, percentiles, bin_edges, bin_counts
FROM edged LEFT JOIN (SELECT feature, list(n ORDER BY i) AS bin_counts FROM counted GROUP BY feature) USING (feature)
UNION ALL
SELECT 'zone_id', 'categorical', count(*), 0, 0, count(DISTINCT zone_id), NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM profiled
"""


BUILD_REFERENCE_SNAPSHOT_SQL = sql_profile(
    f"SELECT * FROM ({sql_time_split(BUILD_TRAINING_FEATURES_SQL)}) WHERE split = 'train'"
)


def offline_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, feature engineering, training and snapshot creation as one restartable job.

    Returns one summary row read from the stored stage outputs: table sizes, training range and champion error metrics.
    """
    tables = (
        read_as_delivered(spark, data_dir, name)
        for name in ("trip_records", "zone_lookup", "weather_lines")
    )
    return build_offline(Workspace.scratch(spark), *tables)


def load_reference_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the snapshots by tag and return the current snapshot's reference probabilities for drift checks.

    Returns one row per histogram bin of each numeric feature, and one per zone. The current snapshot is
    the one with the latest ``frozen_at``.
    """
    store = Workspace.scratch(spark).snapshots
    store.import_all(
        read_table(spark, data_dir, "reference_profiles"),
        read_table(spark, data_dir, "reference_zones"),
    )
    return store.load().probabilities()


LOAD_REFERENCE_SNAPSHOT_SQL = """
WITH newest AS (SELECT snapshot_tag FROM reference_profiles ORDER BY frozen_at DESC, snapshot_tag DESC LIMIT 1)
SELECT snapshot_tag, feature, i - 1 AS bucket, feature = 'trip_count' AS is_target, bin_edges[i] AS lower_edge,
       bin_edges[i + 1] AS upper_edge, bin_counts[i] / list_sum(bin_counts) AS probability
FROM reference_profiles JOIN newest USING (snapshot_tag), unnest(generate_series(1, len(bin_counts))) t(i)
WHERE feature <> 'zone_id' AND list_sum(bin_counts) <> 0
UNION ALL
SELECT snapshot_tag, 'zone_id', zone_id, false, NULL, NULL, row_count / sum(row_count) OVER ()
FROM reference_zones JOIN newest USING (snapshot_tag) QUALIFY sum(row_count) OVER () <> 0
"""


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the logged features per model version, using approximate percentiles to avoid a sort.

    Counts, means and ranges are exact. Percentiles have a relative rank error of at most 0.1%.
    """
    logged_df = inputs.load_logged_inputs(spark, data_dir)
    return compute_approximate_profiles(
        logged_df, "model_version", DEFAULTS.monitor.numeric_features
    )
