"""Streaming tests for out-of-order data and recovery from mid-batch failures."""

from __future__ import annotations

from functools import partial

import pytest

from tests.rows import (
    at,
    hours,
    make_posts_df,
    predictions,
    snapshot,
    stopped_before_publishing,
    table,
    trips,
    values,
)
from zonecast.config import MonitorConfig
from zonecast.operators.actuals import current_actuals
from zonecast.sources.schemas import TABLES
from zonecast.streaming import demand, monitors
from zonecast.streaming.runner import ParquetStreamSource


@pytest.fixture
def run(workspace):
    """Return a helper that appends to the named sources, then runs the stream from its checkpoint to completion."""

    def append_and_run(start_stream, **tables):
        sources = {
            name: ParquetStreamSource(
                workspace.root.child(f"inbox/{name}"), TABLES[name]
            )
            for name in tables
        }
        for name, df in tables.items():
            if df is not None:
                df.write.mode("append").parquet(sources[name].folder.path)
        start_stream(
            *(source.stream() for source in sources.values())
        ).awaitTermination()

    return append_and_run


@pytest.fixture
def ten_trips_an_hour():
    return partial(
        current_actuals, make_posts_df(*((hour, 1, hour, 10.0, 1) for hour in range(9)))
    )


def test_late_trips_are_counted_after_far_future_event(workspace, run):
    job = demand.HourlyDemandStream(workspace)
    run(job.start, trip_records=trips((1, 0), (1, 200_000)))
    with stopped_before_publishing("counts"):
        run(job.start, trip_records=trips((1, 0.5), (1, -9000), (1, 0, 0.0)))
    run(job.start, trip_records=None)
    assert values(job.read(), "hour_ts", "trip_count") == [
        (at(-9000), 1),
        (at(0), 2),
        (at(200_000), 1),
    ]


def test_batch_replay_is_idempotent(workspace):
    job = demand.HourlyDemandStream(workspace)
    for _ in range(2):
        job.apply(trips((1, 0)), "same")
        workspace.demand.apply_posts(make_posts_df((1, 1, 0, 5.0, 1)), "same")
    assert (
        values(job.read(), "trip_count"),
        values(workspace.demand.read(), "n_posts"),
    ) == ([1], [1])


def test_predictions_are_logged_exactly_once_across_restart(workspace, run):
    start_stream = partial(demand.start_prediction_stream, workspace)
    with stopped_before_publishing("serving/predictions"):
        run(start_stream, prediction_log=predictions((1, 0, 5.0), (1, 0, 5.0)))
    run(start_stream, prediction_log=predictions((1, -100, 6.0)))
    assert values(workspace.predictions.read(), "predicted_demand") == [5.0, 5.0, 6.0]


def test_stream_join_handles_late_and_corrected_actuals(workspace, run):
    job = demand.PairStream(workspace)
    early_posts = make_posts_df(
        (5, 1, 0, 10.0, 1), (6, 2, 0, 20.0, 1), (7, 4, 0, 40.0, 1)
    )
    run(
        job.start,
        prediction_log=predictions((1, 0, 1.0), (2, 0, 2.0), (3, 0.5, 3.0)),
        demand_posts=early_posts,
    )
    assert values(job.read(), "zone_id", "trip_count") == [(1, 10.0), (2, 20.0)]
    late_posts = make_posts_df(
        (8, 1, 0, 11.0, 1), (9, 2, 0, 0.0, 0), (1, 3, 0, 30.0, 1), (2, 4, 0, 99.0, 1)
    )
    with stopped_before_publishing("pairs/pairs"):
        run(job.start, prediction_log=predictions((4, 0, 4.0)), demand_posts=late_posts)
    run(job.start, prediction_log=None, demand_posts=None)
    assert values(job.read(), "zone_id", "trip_count") == [
        (1, 11.0),
        (3, 30.0),
        (4, 40.0),
    ]


def test_bias_streak_persists_across_batches_and_restart(
    workspace, run, ten_trips_an_hour
):
    job = monitors.BiasStreakStream(workspace, ten_trips_an_hour)
    run(job.start, prediction_log=predictions((1, 0, 20.0), (1, 1, 20.0)))
    with stopped_before_publishing("bias/streaks"):
        run(
            job.start,
            prediction_log=predictions((1, 2, 20.0), (1, 3, 2.0), (1, 5, 20.0)),
        )
    run(job.start, prediction_log=None)
    assert values(job.read(), "hour_ts", "streak_hours") == [(at(2), 3), (at(3), 4)]


def test_late_prediction_updates_all_affected_windows(
    workspace, run, ten_trips_an_hour
):
    job = monitors.RollingErrorStream(
        workspace, ten_trips_an_hour, hours(0, 9), MonitorConfig(error_hours=(2,))
    )
    run(job.start, prediction_log=predictions((1, 1, 12.0)))
    with stopped_before_publishing("rolling_error/errors"):
        run(job.start, prediction_log=predictions((1, 0, 14.0)))
    run(job.start, prediction_log=None)
    assert values(job.read(), "as_of", "n_preds", "mae") == [
        (at(0), 1, 4.0),
        (at(1), 2, 3.0),
        (at(2), 1, 2.0),
    ]


def test_pending_prediction_is_evaluated_after_actual_arrives(workspace):
    bias_job = monitors.BiasStreakStream(workspace, workspace.demand.read_period)
    error_job = monitors.RollingErrorStream(
        workspace, workspace.demand.read_period, hours(0, 9)
    )

    def apply_batch(batch_id, *rows):
        for job in (bias_job, error_job):
            job.apply(
                predictions(*rows).select(
                    "zone_id", "target_ts", "logged_at", "predicted_demand"
                ),
                batch_id,
            )

    workspace.demand.apply_posts(
        make_posts_df((1, 1, 0, 10.0, 1), (2, 1, 1, 0.0, 0), (3, 1, 2, 10.0, 1))
    )
    apply_batch("first", *((1, hour, 20.0) for hour in range(4)))
    assert bias_job.read().isEmpty()
    workspace.demand.apply_posts(make_posts_df((4, 1, 1, 10.0, 1), (5, 1, 3, 10.0, 1)))
    apply_batch("second", (2, 4, 1.0))
    assert values(bias_job.read(), "hour_ts", "streak_hours") == [
        (at(2), 3),
        (at(3), 4),
    ]
    assert values(error_job.read().filter("window_hours = 24"), "n_preds") == [
        1,
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        4,
    ]


def test_late_and_corrected_counts_raise_and_retract_alerts(workspace, run):
    job = monitors.PerformanceStream(
        workspace, hours(0, 5), MonitorConfig(calibration_threshold=9)
    )
    log_df = predictions(*((1, hour, 20.0) for hour in range(4)))
    run(
        job.start,
        prediction_log=log_df,
        demand_posts=make_posts_df(*((hour, 1, hour, 10.0, 1) for hour in range(3))),
    )
    columns = "as_of", "n_preds_24h", "zones_with_bias_alert", "performance_degraded"
    assert [row[1:] for row in values(job.read(), *columns)] == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
        (3, 0, 0),
        (3, 0, 0),
    ]
    with stopped_before_publishing("performance/verdicts"):
        run(
            job.start,
            prediction_log=None,
            demand_posts=make_posts_df((7, 1, 0, 0.0, 0), (8, 1, 3, 10.0, 1)),
        )
    run(job.start, prediction_log=None, demand_posts=None)
    assert [row[1:] for row in values(job.read(), *columns)] == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
        (3, 0, 0),
    ]


def test_late_rows_update_daily_drift_score(workspace, run):
    def make_log_df(hour, lag):
        return table("prediction_log", [{"target_ts": at(hour), "feat_lag_1h": lag}])

    job = monitors.DailyPsiStream(workspace, snapshot(lag_1h=([0.0, 1.0, 2.0], [5, 5])))
    run(job.start, prediction_log=make_log_df(0, 0.5).union(make_log_df(9000, 0.5)))
    with stopped_before_publishing("daily_psi/scores"):
        run(job.start, prediction_log=make_log_df(1, 1.5))
    run(job.start, prediction_log=None)
    assert values(job.read(), "n_values", "breached") == [(1, True), (2, False)]


def test_cooldowns_persist_across_restart_and_late_records_do_not_change_decisions(
    workspace, run
):
    def make_alerts_df(*rows):
        records = (
            {"alert_id": n, "as_of": at(hour), "retrain_trigger_fired": fired}
            for n, hour, fired in rows
        )
        return table("alert_log", records, model_id=1)

    job = monitors.RetrainGateStream(workspace, lambda: table("retrain_events", []))
    run(job.start, alert_log=make_alerts_df((1, 0, True), (2, 20, False)))
    with stopped_before_publishing("retrain_gate/cooldowns"):
        run(
            job.start,
            alert_log=make_alerts_df(
                (3, 23, True), (4, 40, False), (5, 30, True), (6, 41, True)
            ),
        )
    run(job.start, alert_log=None)
    assert values(job.read(), "attempt_no", "alert_id") == [(1, 1), (2, 6)]
