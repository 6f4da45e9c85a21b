"""Streaming queries that replay stored input in several batches, restarting the job between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from zonecast.config import DEFAULTS
from zonecast.functions.clock import Period, hour_number
from zonecast.queries import inputs
from zonecast.queries.drift import sql_bin_shares
from zonecast.queries.features import VALID_TRIPS
from zonecast.queries.inputs import (
    ACTUALS_CTE,
    PRODUCTION,
    PSI_TERM,
    REFERENCE_BINS_CTE,
    sql_long,
)
from zonecast.queries.quality import (
    HOURLY_PREDICTION_VARIANCE_SQL,
    HOURLY_ROLLING_ERROR_SQL,
    ZONE_BIAS_STREAKS_SQL,
    ZONE_CALIBRATION_SQL,
)
from zonecast.queries.retraining import GATE
from zonecast.session import run_concurrently
from zonecast.sources.schemas import TABLES
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import Workspace
from zonecast.streaming.demand import (
    HourlyDemandStream,
    PairStream,
    start_actuals_stream,
    start_prediction_stream,
)
from zonecast.streaming.monitors import (
    BiasStreakStream,
    DailyPsiStream,
    PerformanceStream,
    RetrainGateStream,
    RollingErrorStream,
)
from zonecast.streaming.runner import ParquetStreamSource, replay

BATCHES = 3


def _replay_as_stream(
    workspace: Workspace,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    **arrival_cols: Column,
) -> None:
    """Replay each named table, unchanged, through the query launched by ``start``, batched in arrival order."""
    spark = workspace.spark
    sources = {
        table: ParquetStreamSource(
            workspace.root.child(f"inbox/{table}"), TABLES[table]
        )
        for table in arrival_cols
    }
    staging_actions = (
        partial(
            sources[table].stage,
            read_table(spark, data_dir, table),
            arrival_col,
            BATCHES,
        )
        for table, arrival_col in arrival_cols.items()
    )
    replay(
        lambda: start(*(source.stream() for source in sources.values())),
        *run_concurrently(spark, *staging_actions),
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly trip counts per zone as trip files arrive.

    No watermark is used, so late trips are always counted and an erroneous future date cannot cause dropped rows.
    """
    workspace = Workspace.scratch(spark)
    job = HourlyDemandStream(workspace)
    _replay_as_stream(
        workspace, data_dir, job.start, trip_records=hour_number("tpep_pickup_datetime")
    )
    return job.read()


STREAM_HOURLY_DEMAND_SQL = (
    f"SELECT zone_id, hour_ts, count(*) AS trip_count FROM {VALID_TRIPS} GROUP BY ALL"
)


def stream_upsert_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of posted trip counts into the demand store.

    The highest ``post_id`` is kept regardless of arrival order. ``n_posts`` also counts superseded posts.
    """
    workspace = Workspace.scratch(spark)
    _replay_as_stream(
        workspace,
        data_dir,
        partial(start_actuals_stream, workspace),
        demand_posts=hour_number("received_at"),
    )
    return workspace.demand.read()


STREAM_UPSERT_ACTUALS_SQL = f"WITH {ACTUALS_CTE} SELECT * FROM actuals"


def stream_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streaming predictions to the date-partitioned prediction log exactly once."""
    workspace = Workspace.scratch(spark)
    _replay_as_stream(
        workspace,
        data_dir,
        partial(start_prediction_stream, workspace),
        prediction_log=hour_number("logged_at"),
    )
    return workspace.predictions.read().select(
        "log_date",
        "zone_id",
        "target_ts",
        "predicted_demand",
        "model_name",
        "model_version",
        "logged_at",
    )


STREAM_PREDICTION_LOG_SQL = """
SELECT target_ts::DATE AS log_date, zone_id, target_ts, predicted_demand, model_name, model_version, logged_at
FROM prediction_log
"""


def stream_join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming predictions to late-arriving actuals that may be corrected.

    Unmatched predictions never expire. A correction updates previously joined rows, and a placeholder
    retracts them.
    """
    workspace = Workspace.scratch(spark)
    job = PairStream(workspace)
    arrival_cols = {
        "prediction_log": hour_number("logged_at"),
        "demand_posts": hour_number("received_at"),
    }
    _replay_as_stream(workspace, data_dir, job.start, **arrival_cols)
    return job.read()


STREAM_JOIN_ACTUALS_SQL = f"""
WITH {ACTUALS_CTE}
SELECT a.zone_id, hour_ts, logged_at, predicted_demand, post_id, trip_count
FROM prediction_log p JOIN actuals a ON a.zone_id = p.zone_id AND hour_ts = date_trunc('hour', target_ts)
WHERE is_actual = 1 AND isfinite(predicted_demand) AND isfinite(trip_count)
"""


def _production_actuals_loader(
    spark: SparkSession, data_dir: str
) -> Callable[[Period], DataFrame]:
    return lambda period: inputs.actuals(spark, data_dir, period).filter(
        PRODUCTION.holds("hour_ts")
    )


def stream_bias_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit bias alerts from a zone's third consecutive biased hour onward, keeping streak state across batches.

    Each batch must contain complete hours.
    """
    workspace = Workspace.scratch(spark)
    job = BiasStreakStream(workspace, _production_actuals_loader(spark, data_dir))
    _replay_as_stream(
        workspace, data_dir, job.start, prediction_log=hour_number("target_ts")
    )
    return job.read()


STREAM_BIAS_STREAKS_SQL = f"""
SELECT zone_id, hour_ts, bias_pct, streak_hours FROM ({ZONE_BIAS_STREAKS_SQL}) WHERE alert_fired
"""


def stream_rolling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute rolling 1-, 7- and 30-day error metrics from streaming predictions.

    Batches may arrive out of order: a late prediction updates every window that contains its hour.
    """
    workspace = Workspace.scratch(spark)
    job = RollingErrorStream(
        workspace, _production_actuals_loader(spark, data_dir), PRODUCTION
    )
    _replay_as_stream(
        workspace, data_dir, job.start, prediction_log=hour_number("logged_at")
    )
    return job.read()


STREAM_ROLLING_ERROR_SQL = (
    f"SELECT * FROM ({HOURLY_ROLLING_ERROR_SQL}) WHERE n_preds > 0"
)


def stream_performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly performance alerts from streaming predictions and posted counts.

    A prediction is evaluated once its actual arrives. Corrections, placeholders and late predictions
    update every affected hour, so they can raise or retract alerts.
    """
    workspace = Workspace.scratch(spark)
    job = PerformanceStream(workspace, PRODUCTION)
    arrival_cols = {
        "prediction_log": hour_number("logged_at"),
        "demand_posts": hour_number("received_at"),
    }
    _replay_as_stream(workspace, data_dir, job.start, **arrival_cols)
    alert_cols = (
        "zones_with_bias_alert",
        "zones_with_calibration_alert",
        "prediction_variance_breached",
    )
    return job.read().select(
        "as_of",
        "n_preds_24h",
        "rmse_24h",
        "mae_24h",
        *alert_cols,
        "performance_degraded",
    )


STREAM_PERFORMANCE_ALERTS_SQL = f"""
SELECT as_of, n_preds AS n_preds_24h, rmse AS rmse_24h, mae AS mae_24h,
       coalesce(biased, 0) AS zones_with_bias_alert, coalesce(miscalibrated, 0) AS zones_with_calibration_alert,
       breached AS prediction_variance_breached,
       breached OR coalesce(biased, miscalibrated, 0) > 0 AS performance_degraded
FROM ({HOURLY_ROLLING_ERROR_SQL}) JOIN ({HOURLY_PREDICTION_VARIANCE_SQL}) USING (as_of)
LEFT JOIN (
    SELECT hour_ts AS as_of, count(*) AS biased FROM ({ZONE_BIAS_STREAKS_SQL}) WHERE alert_fired GROUP BY 1
) USING (as_of)
LEFT JOIN (
    SELECT as_of, count(*) AS miscalibrated FROM ({ZONE_CALIBRATION_SQL}) WHERE breached GROUP BY 1
) USING (as_of)
WHERE window_hours = 24
"""


def stream_daily_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI for each numeric feature from the prediction stream, without waiting for actuals."""
    workspace = Workspace.scratch(spark)
    job = DailyPsiStream(workspace, inputs.load_first_snapshot(spark, data_dir))
    _replay_as_stream(
        workspace, data_dir, job.start, prediction_log=hour_number("logged_at")
    )
    return job.read()


_DAILY_VALUES = sql_long(
    "prediction_log",
    "target_ts::DATE AS log_date",
    DEFAULTS.monitor.numeric_features,
    "feat_",
)
STREAM_DAILY_PSI_SQL = f"""
WITH {REFERENCE_BINS_CTE}
SELECT log_date, feature, sum(n)::BIGINT AS n_values, sum({PSI_TERM}) AS psi, psi > 0.25 AS breached
FROM {sql_bin_shares(_DAILY_VALUES, "log_date")} GROUP BY log_date, feature
"""


def stream_retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a stream of alerts into retraining requests, applying each model's cooldowns.

    Requests cannot be retracted, so an alert is ignored unless it is later than all of the model's previous alerts.
    """
    workspace = Workspace.scratch(spark)
    job = RetrainGateStream(workspace, partial(inputs.events, spark, data_dir))
    _replay_as_stream(workspace, data_dir, job.start, alert_log=col("alert_id"))
    return job.read()


STREAM_RETRAIN_GATE_SQL = f"""
WITH RECURSIVE alerts AS (
    SELECT model_id, as_of, alert_id, retrain_trigger_fired FROM alert_log
    QUALIFY coalesce(as_of > max(as_of) OVER (
        PARTITION BY model_id ORDER BY alert_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), {GATE}
SELECT model_id, (row_number() OVER (PARTITION BY model_id ORDER BY as_of))::INT AS attempt_no, as_of, alert_id
FROM decided WHERE should_attempt
"""
