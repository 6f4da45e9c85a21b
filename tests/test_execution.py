"""Tests for physical plans, skew handling and session behaviour that matter on a cluster."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tests.rows import make_df
from zonecast.operators.actuals import current_actuals, build_pairs
from zonecast.operators.lookup import skew_join, estimate_hot_keys
from zonecast.queries import quality
from zonecast.session import CHECKPOINT_SETTING, materialize, create_scratch_folder


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_per_zone_checks_avoid_joins_and_prune_feature_columns(spark, sample_dir):
    plan = executed_plan(quality.volume_floor_sensitivity(spark, sample_dir))
    assert "Join" not in plan
    assert "feat_" not in plan
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == 2


@pytest.mark.parametrize(
    "predicted", ["sqrt(id)", "1D"], ids=["distinct rows", "copies"]
)
def test_actuals_join_splits_skewed_zone_hour_across_partitions(spark, predicted):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    hour_expr = "TIMESTAMP_NTZ '2024-07-01'"
    n_rows = 600_000
    posts_df = session.range(2000).selectExpr(
        "id post_id", "id zone_id", f"{hour_expr} ts", "id*2D trip_count", "1 is_actual"
    )
    predictions_df = session.range(0, n_rows, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) zone_id",
        f"{hour_expr} target_ts",
        f"{predicted} predicted_demand",
    )
    is_matched = col("trip_count") == col("zone_id") * 2
    counts_df = (
        build_pairs(predictions_df, current_actuals(posts_df))
        .groupBy(spark_partition_id())
        .agg(count_if(is_matched))
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 6


def test_skew_join_salts_hundreds_of_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(0, 600_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 997) zone_id", "id % 400 hour"
    )
    lookup_df = session.range(400_000).selectExpr(
        "id div 400 zone_id", "id % 400 hour", "id number"
    )
    hot_keys = estimate_hot_keys(skewed_df, ["zone_id", "hour"], min_rows=200)
    assert sorted(hot_keys) == [(0, hour) for hour in range(400)]
    joined_df = skew_join(
        skewed_df, lookup_df, ["zone_id", "hour"], hot=hot_keys
    ).withColumn("task", spark_partition_id())
    count_exprs = (
        "count_if(number = 400 * zone_id + hour)",
        "count(DISTINCT task) FILTER (WHERE zone_id = 0)",
    )
    counts_df = joined_df.groupBy("hour").agg(*map(expr, count_exprs))
    assert all(
        n_matched == 1500 and n_tasks > 4
        for _, n_matched, n_tasks in counts_df.collect()
    )
    assert "SortMergeJoin" in executed_plan(counts_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(make_df("x int", [(1,)]))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "stage")
