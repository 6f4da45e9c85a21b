"""Check that per-task sorts and aggregations stay bounded, even when the input is highly compressed."""

from __future__ import annotations

import re

import pytest

from tests.plans import plans_run, count_shuffle_write_rows
from tests.rows import at, hours, values
from zonecast import session
from zonecast.operators import drift
from zonecast.operators.actuals import current_actuals, posts_to_actuals
from zonecast.operators.trips import build_dense_demand
from zonecast.streaming.demand import PairStream
from zonecast.streaming.monitors import PerformanceStream, PendingPredictionJoiner
from zonecast.streaming.runner import ParquetStreamSource


def get_repartition_counts(plans) -> set[int]:
    return {
        int(n)
        for plan in plans
        for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    }


def get_write_sort_flags(plans, folder: str) -> list[bool]:
    return [
        bool(re.search(r"\bSort\b", plan))
        for plan in plans
        if re.search(rf"Arguments: \S*{folder}", plan)
    ]


@pytest.fixture
def corrected_posts(spark):
    """Return one demand post for each of 50 zones, plus a correction for each received 40 days later."""
    hour_expr = f"TIMESTAMP_NTZ '{at(0)}'"
    received_expr = f"{hour_expr} + INTERVAL 40 DAYS * (id div 50) received_at"
    columns = (
        "id post_id",
        "id % 50 zone_id",
        f"{hour_expr} ts",
        "double(id) trip_count",
        "1 is_actual",
        received_expr,
    )
    return spark.range(100).selectExpr(*columns)


def test_stream_join_merges_stored_posts_in_bounded_partitions(
    workspace, monkeypatch, corrected_posts
):
    monkeypatch.setattr(session, "MAX_DEALT_ROWS", 20)
    job = PairStream(workspace)
    actuals = posts_to_actuals(corrected_posts)
    scored_df = actuals.filter("post_id < 50").selectExpr(
        "zone_id", "hour_ts", "hour_ts logged_at", "1D predicted_demand"
    )
    combined_df = scored_df.unionByName(actuals, allowMissingColumns=True)
    job.apply(combined_df.filter("ifnull(post_id < 50, true)"), "first")
    job.apply(combined_df.filter("post_id >= 50"), "second")
    with plans_run(workspace.spark) as plans:
        assert values(job.read(), "post_id") == list(range(50, 100))
    assert get_repartition_counts(plans) == {5}


def make_predictions_and_posts(spark, first_post_id: int, trip_count: int):
    """Build a prediction of 10 and a post with ``trip_count`` for each of 500 zones in each of 40 hours."""
    keys = spark.range(20_000).selectExpr(
        "id", "id % 500 zone_id", "INTERVAL 1 HOUR * (id div 500) since"
    )
    keys = keys.selectExpr("id", "zone_id", f"TIMESTAMP_NTZ '{at(0)}' + since ts")
    posts_df = keys.selectExpr(
        "*", f"id + {first_post_id} post_id", f"{trip_count}D trip_count", "1 is_actual"
    )
    scored_df = keys.selectExpr(
        "zone_id", "ts hour_ts", "ts logged_at", "10D predicted_demand"
    )
    return scored_df.unionByName(posts_to_actuals(posts_df), allowMissingColumns=True)


def test_batch_is_shuffled_once_for_join_and_once_for_evaluation(spark, workspace):
    job = PerformanceStream(workspace, hours(0, 40))
    assert (
        count_shuffle_write_rows(
            spark, lambda: job.apply(make_predictions_and_posts(spark, 0, 20), "first")
        )
        < 70_000
    )
    assert job.pairs.read().count() == 20_000
    assert (
        values(job.read(), "zones_with_bias_alert", "mae_24h")
        == [(0, 10)] * 2 + [(500, 10)] * 38
    )


def test_correction_updates_all_pairs_for_skewed_join_key(spark, workspace):
    job = PerformanceStream(workspace, hours(0, 40))
    first_batch = make_predictions_and_posts(spark, 0, 10)
    hot_key_df = first_batch.filter(
        f"zone_id = 7 AND logged_at = TIMESTAMP_NTZ '{at(0)}'"
    ).crossJoin(spark.range(400_000))
    job.apply(first_batch.union(hot_key_df.drop("id")), "first")
    job.apply(
        make_predictions_and_posts(spark, 20_000, 20).filter("post_id IS NOT NULL"),
        "second",
    )
    assert (
        "SortMergeJoin"
        in job.pairs.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        values(job.read(), "zones_with_bias_alert", "mae_24h")
        == [(0, 10)] * 2 + [(500, 10)] * 38
    )
    assert max(values(job.read(), "n_preds_24h")) == 400_000 + 24 * 500


def test_large_batch_joins_actuals_in_bounded_partitions(
    workspace, monkeypatch, corrected_posts
):
    monkeypatch.setattr(session, "MAX_DEALT_ROWS", 10)
    joiner = PendingPredictionJoiner(
        workspace.root.child("waiting"),
        lambda period: current_actuals(corrected_posts, period),
    )
    columns = "zone_id", "ts target_ts", "ts logged_at", "1D predicted_demand"
    with plans_run(workspace.spark) as plans:
        pairs = joiner.pairs(
            corrected_posts.filter("post_id < 50").selectExpr(*columns), "first"
        )
    assert values(pairs, "zone_id", "trip_count") == [
        (zone, zone + 50) for zone in range(50)
    ]
    assert get_repartition_counts(plans) == {5, 10}


def test_predictions_are_partitioned_by_date_without_sorting(spark, workspace):
    start_expr = f"TIMESTAMP_NTZ '{at(0)}'"
    scored_df = spark.range(200).selectExpr(
        "id zone_id", f"{start_expr} + INTERVAL 1 DAY * (id % 50) target_ts"
    )
    with plans_run(spark) as plans:
        workspace.predictions.append(scored_df)
    assert get_write_sort_flags(plans, "/predictions") == [False]
    assert values(workspace.predictions.read(), "zone_id", "log_date") == [
        (zone, at(zone % 50 * 24).date()) for zone in range(200)
    ]


def test_stream_batches_are_staged_without_sorting(spark, workspace):
    source = ParquetStreamSource(workspace.root.child("inbox"), "id bigint")
    df = spark.range(90)
    with plans_run(spark) as plans:
        publish_callbacks = source.stage(df, df.id % 30, 3)
    assert get_write_sort_flags(plans, "/inbox/") == [False]
    for publish_batch in publish_callbacks:
        publish_batch()
    assert values(
        spark.read.parquet(source.folder.path, recursiveFileLookup=True), "id"
    ) == list(range(90))


def test_window_partition_count_scales_with_zone_count(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_DEALT_ROWS", 100)
    period = hours(0, 6)
    with plans_run(spark) as plans:
        for n_zones in (20, 40):
            zones = spark.range(n_zones).toDF("zone_id")
            counts = zones.selectExpr("*", f"{period.first}L hour", "1L n")
            shares = zones.selectExpr("*", f"1 / {n_zones} share")
            assert (
                values(
                    drift._compute_distribution_psi(
                        counts, shares, [], "zone_id", period, 5
                    ),
                    "psi",
                )
                == [0] * 5
            )
    assert get_repartition_counts(plans) == {4, 8}


def test_demand_grid_partition_count_scales_with_zone_count(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_DEALT_ROWS", 744)
    for n_zones in (5, 10):
        counts = spark.range(n_zones).selectExpr(
            "id zone_id", f"TIMESTAMP_NTZ '{at(3)}' hour_ts", "1L trip_count"
        )
        grid = build_dense_demand(counts, ["2024-07"])
        assert (grid.rdd.getNumPartitions(), grid.count()) == (n_zones, n_zones * 744)
