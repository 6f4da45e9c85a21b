"""Hourly monitoring: run drift and quality checks, evaluate alert rules, and write metrics and alert records.

Backtests and scheduled runs both use :func:`evaluate`, so they evaluate each hour the same way.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from zonecast.config import DEFAULTS, TARGET, ZONE, MonitorConfig, Settings
from zonecast.errors import DataError, NotStoredError
from zonecast.functions.clock import (
    Period,
    hour_number,
    hour_start,
    timestamp_literal,
    time_of,
)
from zonecast.operators import drift, quality
from zonecast.operators.actuals import (
    build_pairs,
    build_pairs_for_period,
    aggregate_by_zone_hour,
)
from zonecast.operators.alerts import alert_records, with_verdicts
from zonecast.operators.correlation import baseline_correlations, correlation_stability
from zonecast.operators.profile import Snapshot
from zonecast.operators.timeline import collapse_shared_hours
from zonecast.plans.champion import predictions_in_force, snapshot_tag_of
from zonecast.session import checkpoint, run_concurrently, materialize
from zonecast.sources.schemas import ALERT_FLAGS, measure_types
from zonecast.sources.stores import TimePartitionedRows
from zonecast.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Extra lookback beyond the longest window before a scheduled run concludes that there is no data.
GRACE_HOURS = 24


@dataclass(frozen=True)
class Evaluation:
    """Results of the monitoring checks for a period.

    ``metrics`` has one wide row per evaluation. ``zone_findings`` has the zone-hours with an active
    bias streak or a calibration breach.
    """

    metrics: DataFrame
    zone_findings: DataFrame

    def until(self, as_of: datetime) -> Evaluation:
        """Return the results up to and including ``as_of``."""
        cutoff_filter = col("as_of") <= timestamp_literal(as_of)
        return Evaluation(
            self.metrics.filter(cutoff_filter), self.zone_findings.filter(cutoff_filter)
        )

    def streaks_at(self, hour: int) -> DataFrame:
        """Return the bias streaks active at the given hour index."""
        return self.zone_findings.filter(
            (col("hour") == hour) & (col("streak_hours") > 0)
        )

    def triggered_hours(self) -> list[datetime]:
        """Return the sorted evaluation times at which the retrain trigger fired."""
        return sorted(
            row.as_of
            for row in self.metrics.filter("retrain_trigger_fired")
            .select("as_of")
            .collect()
        )


@dataclass(frozen=True)
class MonitoringReport:
    """Counts of the hours evaluated and retrain triggers fired in a run."""

    n_hours: int
    n_triggers: int


def _pivot_features(
    df: DataFrame,
    value_col: str,
    prefix: str,
    features: Iterable[str],
    *extra_exprs: str,
) -> DataFrame:
    """Pivot ``value_col`` into one metric column per ``feature``, without aggregating rows."""
    feature_exprs = (
        f"if(feature = '{name}', {value_col}, null) AS {prefix}__{name}"
        for name in features
    )
    return df.selectExpr("as_of", *feature_exprs, *extra_exprs)


def _merge_metric_rows(
    metric_dfs: Sequence[DataFrame], config: MonitorConfig
) -> DataFrame:
    """Merge partial metric rows into one row per ``as_of``. Counts are summed."""
    dtypes = {
        name: dtype
        for name, dtype in measure_types(config).items()
        if name not in ALERT_FLAGS
    }
    agg_by_type = {
        "double": "max({})",
        "bigint": "zeroifnull(sum({}))",
        "boolean": "bool_or({})",
    }
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned.groupBy("as_of").agg(
        *(
            expr(f"{agg_by_type[dtypes[name]].format(name)} AS {name}")
            for name in dtypes
        )
    )


def evaluate(
    pairs: DataFrame,
    snapshot: Snapshot,
    baseline: DataFrame,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
    previous_streaks: DataFrame | None = None,
    baseline_valid_from: datetime = datetime.min,
) -> Evaluation:
    """Run every check for each evaluation hour of the period.

    ``pairs`` must cover the longest lookback window and should be materialized: the checks run
    concurrently, each scanning only the columns it needs and aggregating them to a few values per hour.
    Correlations are not evaluated before ``baseline_valid_from``.
    """
    drift_pairs = collapse_shared_hours(pairs, period, config.drift_hours)

    def check_zone_quality() -> DataFrame:
        return checkpoint(
            quality.zone_findings(pairs, period, config, previous_streaks)
        )

    def check_zone_drift() -> DataFrame:
        scores = drift.compute_zone_psi(
            aggregate_by_zone_hour(drift_pairs), snapshot, period, config
        )
        return checkpoint(scores.selectExpr("as_of", f"psi AS psi__{ZONE}"))

    def check_distributions() -> DataFrame:
        histograms = snapshot.histograms([*config.numeric_features, TARGET])
        scores = drift.compute_rolling_divergence(
            drift_pairs, histograms, period, [config.drift_hours]
        )
        label_kl_expr = f"if(feature = '{TARGET}', kl, null) AS label_kl"
        return checkpoint(
            _pivot_features(
                scores, "psi", "psi", config.numeric_features, label_kl_expr
            )
        )

    def check_null_rates() -> DataFrame:
        ratios = drift.compute_null_rate_drift(drift_pairs, snapshot, period, config)
        return checkpoint(
            _pivot_features(ratios, "ratio", "null_rate_ratio", config.features)
        )

    def check_correlations() -> DataFrame:
        correlation_drops = correlation_stability(
            pairs, baseline, period, config, baseline_valid_from
        )
        return checkpoint(
            _pivot_features(
                correlation_drops, "relative_drop", "corr_drop_pct", config.features
            )
        )

    def check_overall_quality() -> DataFrame:
        return checkpoint(
            quality.compute_overall_quality(
                quality.compute_hourly_quality(pairs), period, config
            )
        )

    checks = (
        check_zone_drift,
        check_correlations,
        check_distributions,
        check_null_rates,
        check_overall_quality,
        check_zone_quality,
    )
    *metric_dfs, findings = run_concurrently(pairs.sparkSession, *checks)
    zone_flags = findings.filter("biased OR miscalibrated").selectExpr(
        "as_of",
        "int(biased) AS zones_with_bias_alert",
        "int(miscalibrated) AS zones_with_calibration_alert",
    )
    # A checkpoint would retain the alert flags' constraints on dozens of columns, which multiply in downstream plans.
    return Evaluation(
        materialize(
            with_verdicts(_merge_metric_rows([*metric_dfs, zone_flags], config), config)
        ),
        findings,
    )


def record(
    workspace: Workspace,
    evaluation: Evaluation,
    config: MonitorConfig = DEFAULTS.monitor,
) -> MonitoringReport:
    """Upsert the metric rows by hour and append one alert record for each."""
    metrics = evaluation.metrics
    model_id = lit(config.model_id).cast("long").alias("model_id")

    def upsert_metrics() -> None:
        write_id = (
            lit(workspace.metrics.history.next_number()).cast("long").alias("write_id")
        )
        workspace.metrics.upsert(metrics.select(model_id, write_id, "*"))

    def append_alerts() -> MonitoringReport:
        flagged_zones = evaluation.zone_findings.filter("biased OR miscalibrated")
        alert_id = (
            hour_number("as_of") + (workspace.alerts.history.next_number() << 32)
        ).alias("alert_id")
        workspace.alerts.append(
            alert_records(metrics, flagged_zones, config).select(
                alert_id, model_id, "*"
            )
        )
        return MonitoringReport(
            *metrics.agg(count("*"), count_if("retrain_trigger_fired")).first()
        )

    return run_concurrently(workspace.spark, append_alerts, upsert_metrics)[0]


def require_snapshot(snapshot: Snapshot) -> None:
    """Raise if the snapshot is missing. Drift is relative to training data, so live data cannot replace it."""
    if not snapshot.features:
        raise NotStoredError(f"reference snapshot {snapshot.tag} is missing")


def load_pairs(predictions: DataFrame, actuals: DataFrame, period: Period) -> DataFrame:
    """Build and materialize the prediction-actual pairs for a period of whole hours."""
    return materialize(build_pairs_for_period(predictions, actuals, period))


def load_champion_pairs(
    workspace: Workspace, predictions: DataFrame, actuals: DataFrame, period: Period
) -> DataFrame:
    """Call :func:`load_pairs` with each hour's predictions from the model that was champion at the time."""
    return load_pairs(
        predictions_in_force(workspace, predictions, period), actuals, period
    )


def build_pairs_and_log_dropped(
    predictions: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Materialize the pairs for all ``predictions`` and log how many were dropped for lack of a usable actual."""
    materialize_pairs = partial(
        materialize, build_pairs(predictions, actuals).drop("target_ts")
    )
    pairs, n_predictions = run_concurrently(
        predictions.sparkSession, materialize_pairs, predictions.count
    )
    log.info(
        "dropped %d of %d predictions that have no usable actual",
        n_predictions - pairs.count(),
        n_predictions,
    )
    return pairs


def require_pairs(pairs: DataFrame, period: Period) -> None:
    """Raise if the period has no pairs to evaluate, which usually means wrong dates or missing actuals."""
    if pairs.filter(period.holds("hour_ts")).isEmpty():
        raise DataError(
            f"no prediction from {period.start} to {period.end} has an actual"
        )


def get_baseline_period(
    period: Period, config: MonitorConfig = DEFAULTS.monitor
) -> Period:
    """The first hours of a monitored period, both ends included, that set its correlation baseline."""
    return Period(period.start, time_of(period.first + config.baseline_hours + 1))


def seed_baseline(
    workspace: Workspace,
    pairs: DataFrame,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """The stored correlation baseline, computed over ``span`` only if there is none."""
    if not workspace.correlation_baseline.exists():
        workspace.correlation_baseline.replace(
            baseline_correlations(pairs, period, config)
        )
    return workspace.correlation_baseline.read()


def run_backtest(
    workspace: Workspace,
    predictions: DataFrame,
    actuals: DataFrame,
    snapshot: Snapshot,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> MonitoringReport:
    """Evaluate and record a historical period at intervals of ``period.step`` hours, in one set of Spark jobs."""
    require_snapshot(snapshot)
    pairs = load_champion_pairs(
        workspace, predictions, actuals, period.with_lookback(config.longest_window)
    )
    require_pairs(pairs, period)
    baseline = seed_baseline(
        workspace, pairs, get_baseline_period(period, config), config
    )
    report = record(
        workspace, evaluate(pairs, snapshot, baseline, period, config), config
    )
    log.info(
        "evaluated %d hours; the trigger fired in %d", report.n_hours, report.n_triggers
    )
    return report


def get_scheduled_lookback(
    as_of: datetime, config: MonitorConfig = DEFAULTS.monitor
) -> Period:
    """Return the full lookback period that a scheduled run reads."""
    return Period.trailing(as_of, config.longest_window + GRACE_HOURS + 1)


def run_scheduled(
    workspace: Workspace,
    predictions: DataFrame,
    actuals: DataFrame,
    snapshot: Snapshot,
    as_of: datetime | None = None,
    config: MonitorConfig = DEFAULTS.monitor,
) -> MonitoringReport | None:
    """Evaluate and record one hour, by default the current one, resuming bias streaks from the previous run.

    Skips the run if there are no pairs or no stored baseline, which must not be seeded from one hour of data.
    """
    require_snapshot(snapshot)
    period = Period.trailing(as_of or datetime.now(), 1)
    if not workspace.correlation_baseline.exists():
        log.error(
            "skipping %s: no correlation baseline is stored; seed one or run a backtest first",
            period.start,
        )
        return None
    pairs = load_champion_pairs(
        workspace, predictions, actuals, get_scheduled_lookback(period.start, config)
    )
    if pairs.isEmpty():
        log.error("skipping %s: no recent prediction has an actual", period.start)
        return None
    previous_streaks = workspace.streaks.after(period.first - 1)
    evaluation = evaluate(
        pairs,
        snapshot,
        workspace.correlation_baseline.read(),
        period,
        config,
        previous_streaks,
    )
    report, _ = run_concurrently(
        workspace.spark,
        lambda: record(workspace, evaluation, config),
        lambda: workspace.streaks.save(
            period.first, evaluation.streaks_at(period.first)
        ),
    )
    log.info(
        "evaluated %s; the trigger %s",
        period.start,
        "fired" if report.n_triggers else "did not fire",
    )
    return report


@dataclass(frozen=True)
class ChampionReview:
    """The champion's version and label drift, with the recent RMSE of logged and active-model predictions."""

    version: int
    snapshot_tag: str
    label_kl: float | None
    logged_rmse: float | None
    monitored_rmse: float | None


def review_champion(
    workspace: Workspace,
    predictions: DataFrame,
    actuals: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> ChampionReview:
    """Evaluate the stored champion at ``as_of``. RMSE covers the same hours as a challenger's holdout would."""
    holdout = Period.trailing(as_of, settings.retrain.holdout_hours)
    snapshot = workspace.snapshots.load()
    pairs = load_champion_pairs(
        workspace, predictions, actuals, Period.trailing(as_of, settings.lookback_hours)
    )
    (label_kl,), (logged_rmse,), (monitored_rmse,) = run_concurrently(
        workspace.spark,
        drift.label_kl(pairs, snapshot, Period.trailing(as_of, 1), settings.monitor)
        .agg(F.max("label_kl"))
        .first,
        build_pairs_for_period(predictions, actuals, holdout).agg(quality.rmse()).first,
        pairs.filter(holdout.holds("hour_ts")).agg(quality.rmse()).first,
    )
    return ChampionReview(
        workspace.registry.champion_version(),
        snapshot.tag,
        label_kl,
        logged_rmse,
        monitored_rmse,
    )


def _psi_features(config: MonitorConfig) -> list[str]:
    return [name for name in config.numeric_features if name not in config.psi_exempt]


def _evaluate_champion_period(
    workspace: Workspace,
    pairs: TimePartitionedRows,
    version: int,
    hours: Period,
    config: MonitorConfig,
) -> DataFrame:
    snapshot = workspace.snapshots.load(snapshot_tag_of(workspace, version))
    lookback_pairs = pairs.read_period(hours.with_lookback(config.drift_hours))
    period_pairs = pairs.read_period(hours)
    drift_pairs = collapse_shared_hours(lookback_pairs, hours, config.drift_hours)
    histograms = snapshot.histograms([*_psi_features(config), TARGET])
    metric_dfs = [
        hours.spine(workspace.spark).select(hour_start("hour").alias("as_of")),
        period_pairs.groupBy(col("hour_ts").alias("as_of")).agg(
            count("*").alias("n_pairs"), quality.rmse().alias("rmse")
        ),
        quality.compute_bias_streaks(
            aggregate_by_zone_hour(period_pairs), config
        ).selectExpr("hour_ts AS as_of", "alert_fired"),
        drift.compute_rolling_divergence(
            drift_pairs, histograms, hours, [config.drift_hours]
        ).selectExpr(
            "as_of",
            f"if(feature = '{TARGET}', kl, null) AS kl",
            f"if(feature = '{TARGET}', null, psi) AS psi",
        ),
        drift.compute_zone_psi(
            aggregate_by_zone_hour(drift_pairs), snapshot, hours, config
        ).select("as_of", "psi"),
    ]
    metrics = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("as_of")
        .agg(
            lit(version).alias("model_version"),
            lit(snapshot.tag).alias("snapshot_tag"),
            zeroifnull(F.sum("n_pairs")).alias("n_pairs"),
            F.max("rmse").alias("rmse"),
            count_if("alert_fired").alias("zones_with_bias_alert"),
            F.max("kl").alias("label_kl"),
            F.max("psi").alias("max_psi"),
        )
    )
    return checkpoint(metrics)


def build_version_timeline(
    workspace: Workspace,
    predictions: DataFrame,
    actuals: DataFrame,
    period: Period,
    config: MonitorConfig = DEFAULTS.monitor,
) -> DataFrame:
    """Return each hour's active model version and snapshot, with its RMSE, bias alerts and drift.

    Every promotion and rollback resets the bias streaks.
    """
    champion_periods = workspace.registry.reigns(period)
    if not champion_periods:
        raise NotStoredError("no model version has been champion yet")
    input_period = period.with_lookback(config.drift_hours)
    champion_pairs = build_pairs_for_period(
        predictions_in_force(workspace, predictions, input_period),
        actuals,
        input_period,
    )
    required_cols = dict.fromkeys(
        (
            ZONE,
            "hour_ts",
            "logged_at",
            "predicted_demand",
            TARGET,
            *_psi_features(config),
        )
    )
    read_periods = (
        span
        for _, hours in champion_periods
        for span in (hours, hours.with_lookback(config.drift_hours))
    )
    pairs = TimePartitionedRows(
        champion_pairs.select(*required_cols), "hour_ts", read_periods
    )
    tasks = (
        partial(_evaluate_champion_period, workspace, pairs, *entry, config)
        for entry in champion_periods
    )
    return reduce(DataFrame.unionByName, run_concurrently(workspace.spark, *tasks))
