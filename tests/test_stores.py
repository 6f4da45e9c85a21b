"""Tests for stored tables and logs: upserts, idempotency and recovery from partial writes."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.rows import (
    at,
    make_df,
    hours,
    make_posts_df,
    predictions,
    table,
    trips,
    values,
)
from zonecast.errors import DataError, NotStoredError
from zonecast.operators.actuals import current_actuals, build_pairs
from zonecast.sources.files import Folder
from zonecast.sources.stores import CommitLog, MergedTable
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import Workspace

AUGUST, SEPTEMBER = 800, 1600


def test_upsert_keeps_highest_post_id_and_preserves_other_partitions(spark, tmp_path):
    store = Workspace(spark, str(tmp_path), grain="day").demand
    store.apply_posts(make_posts_df((9, 1, 0.5, 0.0, 0), (1, 1, 24, 3.0, 1)))
    second_day_files = store.read_period(hours(24, 48)).inputFiles()
    Workspace(spark, str(tmp_path)).demand.apply_posts(make_posts_df((2, 1, 0, 5.0, 1)))
    assert values(store.read(), "hour_ts", "post_id", "is_actual") == [
        (at(0), 9, 0),
        (at(24), 1, 1),
    ]
    assert store.read_period(hours(24, 48)).inputFiles() == second_day_files


def test_small_batches_are_compacted_without_rewriting_month_partition(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(MergedTable, "MAX_RUNS", 3)
    store = workspace.demand
    store.apply_posts(
        make_posts_df(*((zone, zone, zone % 700, zone / 7, 1) for zone in range(5000)))
    )
    base_files = set(store.read().inputFiles())
    for post_id in (6003, 6001, 6005, 6002, 6004):
        store.apply_posts(make_posts_df((post_id, 0, 0, float(post_id), 1)))
        new_files = set(store.read().inputFiles()) - base_files
        assert base_files < set(store.read().inputFiles())
        assert spark.read.parquet(*new_files).count() <= 2
    assert values(
        store.read_period(hours(0, 1)).filter("zone_id = 0"), "trip_count", "n_posts"
    ) == [(6005.0, 6)]


def test_commit_log_lookups_list_bounded_number_of_files(workspace, monkeypatch):
    monkeypatch.setattr(CommitLog, "NOTES_PER_SHELF", 10)
    commit_log = CommitLog(workspace.root)
    listed_names = []
    list_names = Folder.names
    for number in range(1, 62):
        commit_log.record(f"batch {number}")
    assert [commit.number for commit in commit_log.commits(since=8)] == list(
        range(8, 62)
    )
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_names.extend(list_names(folder)) or list_names(folder),
    )
    assert (
        commit_log.has("batch 3"),
        commit_log.has("batch 62"),
        commit_log.next_number(),
    ) == (True, False, 62)
    assert len(listed_names) <= 10


def test_append_retries_post_write_failure_without_duplicating_rows(
    workspace, monkeypatch
):
    original_write = DataFrameWriter.parquet
    failures = [PySparkException("lost by the test")]

    def write_then_fail(writer, path):
        original_write(writer, path)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
    for _ in range(2):
        workspace.predictions.append(predictions((1, 0, 5.0), (1, 0, 5.0)), "first")
    assert not failures
    assert workspace.predictions.read().count() == 2


def test_log_range_read_prunes_date_partitions(workspace):
    with pytest.raises(NotStoredError):
        workspace.predictions.read()
    workspace.predictions.append(
        predictions(*((1, hour, 5.0) for hour in (23.9, 24, 47.9, 48)))
    )
    day_df = workspace.predictions.read(hours(24, 48))
    assert values(day_df, "target_ts") == [at(24), at(47.9)]
    assert all("log_date=2024-07-02" in path for path in day_df.inputFiles())
    empty_df = workspace.predictions.read(hours(500, 600))
    assert (empty_df.count(), empty_df.columns) == (0, day_df.columns)


def test_metrics_upsert_replaces_entire_row_when_schema_changes(workspace):
    base_schema = "model_id bigint, as_of timestamp_ntz, write_id bigint"
    workspace.metrics.upsert(
        make_df(
            f"{base_schema}, old double", [(1, at(0), 1, 0.1), (1, at(AUGUST), 2, 0.2)]
        )
    )
    workspace.metrics.upsert(
        make_df(f"{base_schema}, new double", [(1, at(0), 3, 0.3)])
    )
    assert values(workspace.metrics.read(), "write_id", "old", "new") == [
        (2, 0.2, None),
        (3, None, 0.3),
    ]


def test_event_log_writes_json_lines_and_reads_empty_when_missing(workspace):
    assert workspace.retrain_events.read_or_empty().isEmpty()
    workspace.retrain_events.append(
        table("retrain_events", [{"as_of": at(1), "reason": 'a "b"\nç'}])
    )
    (folder,) = workspace.retrain_events.paths()
    (line,) = [
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert json.loads(line)["reason"] == 'a "b"\nç'
    assert json.loads(line)["as_of"].startswith("2024-07-01T01:00:00")


def test_compaction_preserves_rows_and_committed_batch_ids(workspace):
    log = workspace.retrain_events
    for number in (1, 2, 1):
        log.append(table("retrain_events", [{"event_id": number}]), f"batch {number}")
        log.compact()
    assert (values(log.read(), "event_id"), len(log.paths())) == ([1, 2], 1)


def test_superseded_folders_contain_exactly_the_unreferenced_files(workspace):
    workspace.demand.apply_posts(
        make_posts_df((1, 1, 0, 5.0, 1), (2, 1, AUGUST, 6.0, 1))
    )
    workspace.demand.apply_posts(make_posts_df((3, 1, 0, 7.0, 1)))
    workspace.demand.compact()
    for count in (1, 2):
        workspace.production_demand.replace(make_df("trip_count bigint", [(count,)]))

    def list_parquet_files(*folders):
        return {
            path.as_uri().replace("%3D", "=")
            for folder in folders
            for path in Path(folder).rglob("*.parquet")
        }

    active_files = {
        *workspace.demand.read().inputFiles(),
        *workspace.production_demand.read().inputFiles(),
    }
    assert len(workspace.superseded()) == 3
    assert (
        list_parquet_files(*workspace.superseded())
        == list_parquet_files(workspace.root.path) - active_files
    )


def test_build_pairs_joins_zone_ids_of_different_integer_widths():
    posts_df = make_posts_df((1, 7, 0, 5.0, 1))
    actuals = current_actuals(
        posts_df.withColumn("zone_id", posts_df.zone_id.cast("short"))
    )
    assert values(
        build_pairs(predictions((7, 0.5, 4.0), (7 + 2**32, 0, 4.0)), actuals), "zone_id"
    ) == [7]


def test_snapshot_load_raises_if_snapshot_or_target_profile_is_missing(workspace):
    with pytest.raises(NotStoredError):
        workspace.snapshots.load()
    profiles = [
        {"snapshot_tag": "v1", "feature": "trip_count", "frozen_at": at(0)},
        {"snapshot_tag": "later", "feature": "lag_1h", "frozen_at": at(1)},
    ]
    workspace.snapshots.import_all(
        table("reference_profiles", profiles), table("reference_zones", [])
    )
    with pytest.raises(DataError, match="later has no profile of the target"):
        workspace.snapshots.load()
    assert list(workspace.snapshots.load("v1").features) == ["trip_count"]
