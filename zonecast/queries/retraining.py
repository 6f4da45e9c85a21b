"""Queries for retraining decisions, challenger training and the effects of model promotion."""

from __future__ import annotations

from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from zonecast.config import DEFAULTS
from zonecast.functions.clock import Period, timestamp_literal
from zonecast.operators import gate, promotions, quality
from zonecast.operators.profile import PROFILE_COLUMNS
from zonecast.operators.splits import holdout_split
from zonecast.plans import monitoring, retraining, tuning
from zonecast.plans.closed_loop import loop_timeline, run_closed_loop
from zonecast.queries import inputs
from zonecast.queries.inputs import (
    ALERTS_CTE,
    EVENTS_CTE,
    METRICS_CTE,
    PAIRS_CTE,
    PRODUCTION,
)
from zonecast.queries.quality import HOURLY_ERRORS
from zonecast.queries.training import PATIENT_MODEL, sql_profile
from zonecast.session import create_local_dataframe
from zonecast.sources.workspace import Workspace

RETRAIN_AT = datetime(2024, 10, 15)
_LOOKBACK = Period.trailing(RETRAIN_AT, DEFAULTS.retrain.lookback_hours)


def _load_recent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_materialized_pairs(spark, data_dir, _LOOKBACK)


_RECENT = """
recent AS (
    SELECT *, if(hour_ts <= '2024-10-10', 'train', 'holdout') AS split
    FROM pairs WHERE hour_ts > '2024-09-15' AND hour_ts <= '2024-10-15'
)"""


def retrain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the 30 days of serving data before 15 October 2024 into a training set and a five-day holdout.

    Uses logged features so that the challenger trains on the values seen at serving time. ``usable``
    indicates whether both sets have at least 1,000 rows.
    """
    split = retraining.split_for_retraining(
        _load_recent_pairs(spark, data_dir), RETRAIN_AT
    )
    is_usable = lit(split.usable).alias("usable")
    return split.rows.select(
        "zone_id",
        "hour_ts",
        "split",
        is_usable,
        "trip_count",
        *DEFAULTS.features.numeric_inputs,
    )


RETRAIN_SPLIT_SQL = f"""
WITH {PAIRS_CTE}, {_RECENT}
SELECT zone_id, hour_ts, split,
       least(count(*) FILTER (split = 'train') OVER (), count(*) FILTER (split = 'holdout') OVER ()) >= 1000 AS usable,
       trip_count, {", ".join(DEFAULTS.features.numeric_inputs)}
FROM recent
"""


def retrain_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each hour whether there is enough data to retrain, and the RMSE a challenger must beat.

    ``status`` is ``no_data``, ``too_small`` or ``ready``. No model is trained.
    """
    return quality.compute_retrain_readiness(inputs.pairs(spark, data_dir), PRODUCTION)


RETRAIN_READINESS_SQL = f"""
WITH {PAIRS_CTE}, {HOURLY_ERRORS},
sizes AS (
    SELECT as_of, coalesce(sum(n) FILTER (hour_ts <= as_of - INTERVAL 120 HOUR), 0)::BIGINT AS n_train,
           coalesce(sum(n) FILTER (hour_ts > as_of - INTERVAL 120 HOUR), 0)::BIGINT AS n_holdout,
           sum(squared) FILTER (hour_ts > as_of - INTERVAL 120 HOUR) AS squared
    FROM hours LEFT JOIN errors ON hour_ts <= as_of AND hour_ts > as_of - INTERVAL 720 HOUR GROUP BY as_of
)
SELECT as_of, n_train, n_holdout,
       CASE WHEN n_train + n_holdout = 0 THEN 'no_data' WHEN least(n_train, n_holdout) < 1000 THEN 'too_small'
            ELSE 'ready' END AS status,
       if(status = 'ready', sqrt(squared / n_holdout), NULL) AS champion_rmse, 0.95 * champion_rmse AS rmse_to_beat
FROM sizes
"""


_REVIEW = "champion_version int, champion_snapshot string, label_kl double, logged_rmse double, monitored_rmse double"
_OUTCOME = (
    "n_train bigint, n_holdout bigint, champion_rmse double, challenger_rmse double, improvement_pct double, "
    "promoted boolean, reason string"
)


def _to_outcome_row(attempt: retraining.Attempt) -> list:
    return [getattr(attempt, name) for name in StructType.fromDDL(_OUTCOME).names]


def retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and conditionally promote a challenger as of 15 October 2024.

    Both models are evaluated on the same five-day holdout, and promotion requires an RMSE improvement of
    more than 5%. Insufficient data is reported with reason ``data_error`` instead of raising.
    """
    attempt = retraining.run_retrain_cycle(
        Workspace.scratch(spark),
        *inputs.load_predictions_and_actuals(spark, data_dir),
        RETRAIN_AT,
    )
    row = attempt.as_of, *_to_outcome_row(attempt), attempt.snapshot_tag
    return create_local_dataframe(
        spark, [row], f"as_of timestamp_ntz, {_OUTCOME}, snapshot_tag string"
    )


def backtest_with_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monitoring, gated retraining and promotion loop over the production months.

    Returns one row per hour with the check results, the active model version and the outcome of any
    retraining attempt. A promotion replaces subsequent predictions, the snapshot and the correlation
    baseline, and resets bias streaks.
    """
    workspace = Workspace.scratch(spark)
    run_closed_loop(
        workspace,
        *inputs.load_predictions_and_actuals(spark, data_dir),
        inputs.load_first_snapshot(spark, data_dir),
        PRODUCTION,
    )
    return loop_timeline(workspace, PRODUCTION).drop("baseline_ready", "max_corr_drop")


def causal_backtest_with_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the retraining loop without look-ahead, as it would run in production.

    A correlation baseline is used only once its 30-day window is complete, so the correlation check is
    suppressed for 30 days after a promotion. All other checks keep running.
    """
    workspace = Workspace.scratch(spark)
    snapshot = inputs.load_first_snapshot(spark, data_dir)
    run_closed_loop(
        workspace,
        *inputs.load_predictions_and_actuals(spark, data_dir),
        snapshot,
        PRODUCTION,
        causal=True,
    )
    return loop_timeline(workspace, PRODUCTION)


def _create_live_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace with the first snapshot, using the model that wrote the prediction log as champion."""
    workspace = Workspace.scratch(spark)
    snapshot = inputs.load_first_snapshot(spark, data_dir)
    workspace.snapshots.import_all(snapshot.profiles, snapshot.zones)
    workspace.registry.adopt_live_model()
    return workspace


def champion_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review the champion and attempt a retrain in four autumn 2024 runs that share only persisted state.

    A model promoted in one run is the champion for the next. The second run reuses the first run's
    timestamp to show that an identical model is not promoted again.
    """
    workspace_path = _create_live_workspace(spark, data_dir).root.path
    predictions_and_actuals = inputs.load_predictions_and_actuals(spark, data_dir)
    rows = []
    for run_no, as_of in enumerate(
        (RETRAIN_AT, RETRAIN_AT, datetime(2024, 10, 22), datetime(2024, 11, 19)),
        start=1,
    ):
        workspace = Workspace(spark, workspace_path)
        review = monitoring.review_champion(workspace, *predictions_and_actuals, as_of)
        attempt = retraining.run_retrain_cycle(
            workspace, *predictions_and_actuals, as_of
        )
        rows.append((run_no, as_of, *astuple(review), *_to_outcome_row(attempt)))
    return create_local_dataframe(
        spark, rows, f"run_no int, as_of timestamp_ntz, {_REVIEW}, {_OUTCOME}"
    )


def roll_back_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each production hour with its active model version, across a promotion and a rollback.

    A model is promoted on 15 October 2024. The first version and its snapshot are restored four days later.
    """
    workspace = _create_live_workspace(spark, data_dir)
    pairs = _load_recent_pairs(spark, data_dir)
    predictions, actuals = inputs.load_predictions_and_actuals(spark, data_dir)
    model = retraining.train_challenger(holdout_split(pairs, RETRAIN_AT))
    attempt = retraining.Attempt(RETRAIN_AT, retraining.PROMOTED, challenger=model)
    retraining.promote(workspace, pairs, attempt, logged=predictions)
    retraining.roll_back(workspace, 1, datetime(2024, 10, 19))
    return monitoring.build_version_timeline(
        workspace, predictions, actuals, PRODUCTION
    )


def tune_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search ``max_leaves`` and ``min_leaf_rows`` on the 30 days before 15 October 2024.

    Model selection uses a five-day validation window before the holdout, so ``holdout_rmse`` is an unbiased
    estimate.
    """
    candidates = [
        replace(PATIENT_MODEL, max_leaves=leaves, min_leaf_rows=min_rows)
        for leaves in (15, 63)
        for min_rows in (20, 100)
    ]
    return tuning.tune(
        Workspace.scratch(spark),
        _load_recent_pairs(spark, data_dir),
        RETRAIN_AT,
        candidates,
    ).drop("as_of")


def champion_challenger_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger per zone to expose regressions masked by an overall improvement.

    The challenger is trained as of 15 October 2024. The champion is evaluated on its logged predictions.
    """
    return retraining.compare_by_zone(_load_recent_pairs(spark, data_dir), RETRAIN_AT)


def rescore_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prediction-actual pairs, rescoring those after 15 October 2024 with a model promoted that day.

    ``logged_demand`` preserves the original prediction. The prediction log is not modified.
    """
    pairs = inputs.pairs(spark, data_dir).withColumn(
        "logged_demand", col("predicted_demand")
    )
    model = retraining.train_challenger(
        holdout_split(_load_recent_pairs(spark, data_dir), RETRAIN_AT)
    )
    is_rescored = (col("hour_ts") > timestamp_literal(RETRAIN_AT)).alias("rescored")
    return retraining.rescore(pairs, model, RETRAIN_AT).select(
        "zone_id",
        "hour_ts",
        "logged_at",
        "trip_count",
        "logged_demand",
        is_rescored,
        "predicted_demand",
    )


def rebaseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reference snapshot from the training data of a challenger promoted on 15 October 2024.

    Monitoring the new model against the old snapshot would report drift immediately. Rebaselining refits
    the bins, archives the correlation baseline and resets bias streaks.
    """
    snapshot = retraining.rebaseline(
        Workspace.scratch(spark), _load_recent_pairs(spark, data_dir), RETRAIN_AT
    )
    return snapshot.profiles.select("snapshot_tag", *PROFILE_COLUMNS)


REBASELINE_SNAPSHOT_SQL = f"""
WITH {PAIRS_CTE}, {_RECENT}
SELECT 'retrain_20241015_0000' AS snapshot_tag, * FROM ({sql_profile("SELECT * FROM recent WHERE split = 'train'")})
"""


def _load_gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = inputs.alerts(spark, data_dir).select(
        "model_id", "as_of", "retrain_trigger_fired"
    )
    return gate.compute_gate_decisions(alerts, inputs.events(spark, data_dir))


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each evaluation whether the promotion and attempt cooldowns allow a retrain.

    A trigger is suppressed within 7 days of a promotion or within one day of the last attempt that the gate
    allowed.
    """
    return _load_gate_decisions(spark, data_dir).drop("retrain_trigger_fired")


GATE = f"""{EVENTS_CTE},
dated AS (
    SELECT a.*, epoch(a.as_of - p.as_of) / 86400 AS days_since_promotion,
           retrain_trigger_fired AND coalesce(days_since_promotion >= 7, true) AS eligible
    FROM alerts a
    ASOF LEFT JOIN (SELECT * FROM attempts WHERE promoted) p ON a.model_id = p.model_id AND a.as_of > p.as_of
),
allowed AS (
    SELECT model_id, min(as_of) AS as_of FROM dated WHERE eligible GROUP BY model_id
    UNION ALL
    SELECT model_id, min(d.as_of) FROM allowed a JOIN dated d USING (model_id)
    WHERE eligible AND d.as_of >= a.as_of + INTERVAL 24 HOUR GROUP BY model_id
),
decided AS (
    SELECT d.*, a.as_of IS NOT NULL AS should_attempt
    FROM dated d LEFT JOIN allowed a ON a.model_id = d.model_id AND a.as_of = d.as_of
)"""
RETRAIN_GATE_SQL = f"""
WITH RECURSIVE {ALERTS_CTE}, {GATE}
SELECT model_id, as_of, should_attempt,
       CASE WHEN NOT retrain_trigger_fired THEN 'trigger_not_fired' WHEN NOT eligible THEN 'promotion_cooldown_active'
            WHEN NOT should_attempt THEN 'failed_attempt_cooldown_active'
            ELSE 'trigger_fired_and_eligible' END AS reason,
       days_since_promotion,
       epoch(as_of - max(if(should_attempt, as_of, NULL)) OVER (
           PARTITION BY model_id ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 86400
           AS days_since_attempt
FROM decided
"""


def cooldown_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's retraining run count with and without the one-day attempt cooldown.

    ``saving_factor`` is the ratio of attempts without the cooldown to attempts with it.
    """
    return gate.compute_cooldown_effect(_load_gate_decisions(spark, data_dir))


COOLDOWN_SAVINGS_SQL = f"""
WITH RECURSIVE {ALERTS_CTE}, {GATE}
SELECT model_id, count(*) FILTER (retrain_trigger_fired) AS n_triggers,
       count(*) FILTER (eligible) AS n_without_cooldown, count(*) FILTER (should_attempt) AS n_with_cooldown,
       n_without_cooldown / nullif(n_with_cooldown, 0) AS saving_factor
FROM decided GROUP BY model_id
"""


def promotion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit challenger results against the 5% promotion threshold, per model and month.

    The improvement is recomputed from the stored champion and challenger RMSE. ``n_disputed`` counts the
    recorded decisions that are inconsistent with it.
    """
    return promotions.audit_promotions(inputs.events(spark, data_dir))


PROMOTION_AUDIT_SQL = f"""
WITH {EVENTS_CTE},
compared AS (
    SELECT *, CASE WHEN isfinite(champion_rmse) AND isfinite(challenger_rmse) AND champion_rmse > 0
                   THEN (champion_rmse - challenger_rmse) / champion_rmse END AS gain
    FROM attempts
)
SELECT model_id, date_trunc('month', as_of)::DATE AS month_start, count(*) AS n_attempts, count(gain) AS n_compared,
       count(*) FILTER (gain < 0) AS n_worse, count(*) FILTER (gain > 0.05) AS n_passing,
       count(*) FILTER (promoted <> coalesce(gain > 0.05, false)) AS n_disputed,
       avg(gain) AS mean_improvement, max(gain) AS best_improvement
FROM compared GROUP BY ALL
"""


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all promotions and return the full version history, with one champion per model.

    Each model starts at version 1, and each promotion registers the next version with its snapshot tag.
    """
    return retraining.apply_promotions(
        Workspace.scratch(spark), inputs.events(spark, data_dir)
    )


MODEL_REGISTRY_SQL = f"""
WITH {EVENTS_CTE},
versions AS (
    SELECT DISTINCT model_id, '1' AS model_version, 'v1' AS snapshot_tag, NULL::TIMESTAMP AS promoted_at FROM attempts
    UNION ALL
    SELECT model_id, new_model_version, strftime(as_of, 'retrain_%Y%m%d_%H%M'), as_of FROM attempts WHERE promoted
)
SELECT model_id, (row_number() OVER w)::INT AS version_no, model_version, snapshot_tag, promoted_at,
       lead(promoted_at) OVER w AS replaced_at, if(replaced_at IS NULL, 'champion', 'previous_champion') AS role
FROM versions WINDOW w AS (PARTITION BY model_id ORDER BY promoted_at NULLS FIRST)
"""


def detect_and_recover_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours from first input drift to trigger, and from trigger to promotion, per champion period.

    Drift is a population stability index (PSI) above 0.25 for any feature that can trigger a retrain.
    """
    return promotions.compute_response_times(
        inputs.metrics(spark, data_dir), inputs.events(spark, data_dir)
    )


_INPUT_DRIFT = " OR ".join(
    f"(psi__{name} > 0.25 AND NOT isnan(psi__{name}))"
    for name in DEFAULTS.monitor.features
    if name not in DEFAULTS.monitor.psi_exempt
)
DETECT_AND_RECOVER_TIMES_SQL = f"""
WITH {METRICS_CTE}, {EVENTS_CTE},
promotions AS (
    SELECT model_id, as_of AS promoted_at, (row_number() OVER (PARTITION BY model_id ORDER BY as_of))::INT AS epoch_no
    FROM attempts WHERE promoted
),
placed AS (
    SELECT *, (1 + (SELECT count(*) FROM promotions p WHERE p.model_id = m.model_id AND promoted_at < as_of))::INT
           AS epoch_no
    FROM metrics m
),
drifting AS (
    SELECT *, min(if({_INPUT_DRIFT}, as_of, NULL)) OVER (PARTITION BY model_id, epoch_no) AS first_drift FROM placed
),
epochs AS (
    SELECT model_id, epoch_no, first_drift,
           min(as_of) FILTER (retrain_trigger_fired AND as_of >= first_drift) AS first_trigger
    FROM drifting GROUP BY ALL
)
SELECT *, epoch(first_trigger - first_drift) / 3600 AS hours_to_detect,
       epoch(promoted_at - first_trigger) / 3600 AS hours_to_recover
FROM epochs LEFT JOIN promotions USING (model_id, epoch_no)
"""
