"""Streaming jobs that incrementally update monitoring results from predictions and alert records."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    row_number,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from zonecast.config import DEFAULTS, MonitorConfig, RetrainConfig
from zonecast.functions.clock import Period, hour_number, hour_start, time_of
from zonecast.functions.numeric import is_in_set, is_finite
from zonecast.operators import quality
from zonecast.operators.actuals import (
    attach_actuals,
    is_valid_pair,
    aggregate_by_zone_hour,
    strip_feature_prefix,
)
from zonecast.operators.alerts import has_degraded
from zonecast.operators.drift import is_psi_breached
from zonecast.operators.gate import compute_gate_decisions
from zonecast.operators.lookup import find_hot_keys
from zonecast.operators.ordering import (
    BLOCK,
    latest_per_key,
    max_before,
    with_range_blocks,
)
from zonecast.operators.profile import Snapshot
from zonecast.session import (
    MAX_DEALT_ROWS,
    checkpoint,
    repartition_by_row_count,
    materialize,
)
from zonecast.sources.files import Folder
from zonecast.sources.schemas import performance_types
from zonecast.sources.stores import MergedTable, Table
from zonecast.sources.workspace import Workspace
from zonecast.streaming.demand import PairStream
from zonecast.streaming.runner import start_stream

# Returns the current actuals for a period. Called for every micro-batch so long-running streams pick up new actuals.
ActualsReader = Callable[[Period], DataFrame]

_PREDICTION = ("zone_id", "target_ts", "logged_at", "predicted_demand")


def _collect_distinct_hours(df: DataFrame, time_col: str) -> set[int]:
    """Collect the distinct hour numbers in ``time_col``. The result size is bounded by the time range."""
    return {hour for (hour,) in df.select(hour_number(time_col)).distinct().collect()}


def _get_affected_hours(
    hours: Iterable[int], offsets: range, period: Period
) -> set[int]:
    """Return every ``hour + offset`` that falls within ``period``."""
    affected_hours, next_hour = set(), period.first
    for hour in sorted(hours):
        stop = min(hour + offsets.stop, period.last + 1)
        affected_hours.update(range(max(hour + offsets.start, next_hour), stop))
        next_hour = max(next_hour, stop)
    return affected_hours


def _make_deduplicator(*keys: str, by: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: latest_per_key(df, keys, by)


class PendingPredictionJoiner:
    """Joins prediction micro-batches to stored actuals, retrying unmatched predictions in every batch.

    Matched pairs are persisted together with pending predictions, so replaying a batch returns the same
    pairs even if more actuals have arrived since.
    """

    def __init__(self, folder: Folder, actuals_reader: ActualsReader):
        self.actuals = actuals_reader
        self.table = Table(
            folder,
            "zone_id bigint, target_ts timestamp_ntz, logged_at timestamp_ntz, predicted_demand double, "
            "hour_ts timestamp_ntz, trip_count double, is_actual int",
        )

    def pairs(self, predictions: DataFrame, batch: str) -> DataFrame:
        """Return the prediction-actual pairs newly matched in this batch."""
        if not self.table.history.has(batch):
            pending = self.table.read_or_empty().filter(
                ~is_valid_pair().eqNullSafe(True)
            )
            candidates = predictions.filter(is_finite("predicted_demand")).unionByName(
                pending.select(*_PREDICTION)
            )
            hourly_counts = dict(
                candidates.groupBy(hour_number("target_ts")).count().collect()
            ) or {0: 0}
            actuals = self.actuals(
                Period.of_hours(min(hourly_counts), max(hourly_counts))
            )
            self.table.replace(
                attach_actuals(candidates, actuals, sum(hourly_counts.values())), batch
            )
        return self.table.read().filter(is_valid_pair())


class BiasStreakStream:
    """Computes bias alerts from predictions that arrive in complete hours.

    Each breaching zone-hour and its streak length are stored in a table rather than in keyed streaming
    state. This allows a micro-batch to be pre-aggregated before grouping by zone, and lets a late-arriving
    actual extend the streaks of subsequent hours.
    """

    def __init__(
        self,
        workspace: Workspace,
        actuals_reader: ActualsReader,
        config: MonitorConfig = DEFAULTS.monitor,
    ):
        self.folder = workspace.root.child("streams/bias")
        self.config = config
        self.waiting = PendingPredictionJoiner(
            self.folder.child("waiting"), actuals_reader
        )
        schema = (
            "zone_id bigint, hour_ts timestamp_ntz, hour bigint, trip_count double, first_predicted double, "
            "bias_pct double, streak_hours int"
        )
        deduplicate = _make_deduplicator("zone_id", "hour_ts", by="streak_hours")
        self.streaks = MergedTable(
            self.folder.child("streaks"),
            schema,
            "hour_ts",
            deduplicate,
            workspace.grain,
        )

    def start(
        self, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream. Without an ``interval``, process all available data and stop."""
        return start_stream(
            predictions.select(*_PREDICTION),
            self.folder.child("checkpoint"),
            self.apply,
            interval,
        )

    def apply(self, predictions: DataFrame, batch: str) -> None:
        """Recompute bias from the earliest new hour onward and upsert new or extended streaks."""
        pairs = self.waiting.pairs(predictions, batch)
        if self.streaks.history.has(batch) or not (
            hours := _collect_distinct_hours(pairs, "hour_ts")
        ):
            return
        stored = self.streaks.read_period(Period(time_of(min(hours) - 1), datetime.max))
        is_earlier = col("hour") < min(hours)
        new_zone_hours = aggregate_by_zone_hour(pairs).join(
            stored, ["zone_id", "hour"], "left_anti"
        )
        later_zone_hours = stored.filter(~is_earlier).withColumnRenamed(
            "streak_hours", "known"
        )
        zone_hours = new_zone_hours.unionByName(
            later_zone_hours, allowMissingColumns=True
        )
        recomputed = quality.with_bias(
            zone_hours, self.config, carried=stored.filter(is_earlier)
        )
        changed = recomputed.filter("streak_hours > zeroifnull(known)").withColumn(
            "hour_ts", hour_start("hour")
        )
        self.streaks.add(changed.select(*stored.columns), batch)

    def read(self) -> DataFrame:
        """Return the zone-hours whose bias streak has reached the alert threshold."""
        alerts = self.streaks.read().filter(
            col("streak_hours") >= self.config.bias_streak_hours
        )
        return alerts.select("zone_id", "hour_ts", "bias_pct", "streak_hours")


class RollingErrorStream:
    """Computes rolling errors over a period from predictions that may arrive out of order.

    The state consists of three sums per hour. Each batch recomputes only the windows that contain one of
    its hours, so the cost is independent of the number of earlier predictions.
    """

    def __init__(
        self,
        workspace: Workspace,
        actuals_reader: ActualsReader,
        period: Period,
        config: MonitorConfig = DEFAULTS.monitor,
    ):
        self.folder = workspace.root.child("streams/rolling_error")
        self.period = period
        self.config = config
        self.waiting = PendingPredictionJoiner(
            self.folder.child("waiting"), actuals_reader
        )
        sums_schema = "hour_ts timestamp_ntz, n bigint, squared double, absolute double"
        self.sums = MergedTable(
            self.folder.child("sums"), sums_schema, "hour_ts", self._totals
        )
        errors_schema = "as_of timestamp_ntz, window_hours int, n_preds bigint, rmse double, mae double"
        deduplicate = _make_deduplicator("as_of", "window_hours", by="n_preds")
        self.errors = MergedTable(
            self.folder.child("errors"), errors_schema, "as_of", deduplicate
        )

    @staticmethod
    def _totals(sums: DataFrame) -> DataFrame:
        return sums.groupBy("hour_ts").agg(
            *(F.sum(name).alias(name) for name in ("n", "squared", "absolute"))
        )

    def start(
        self, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream. Without an ``interval``, process all available data and stop."""
        return start_stream(
            predictions.select(*_PREDICTION),
            self.folder.child("checkpoint"),
            self.apply,
            interval,
        )

    def apply(self, predictions: DataFrame, batch: str) -> None:
        """Add one micro-batch to the hourly sums and upsert the affected windows."""
        pairs = self.waiting.pairs(predictions, batch)
        max_window_hours = max(self.config.error_hours)
        self.sums.add(quality.compute_error_sums(pairs, "hour_ts"), batch)
        if affected_hours := _get_affected_hours(
            _collect_distinct_hours(pairs, "hour_ts"),
            range(max_window_hours),
            self.period,
        ).intersection(self.period.hours):
            affected_period = Period.of_hours(min(affected_hours), max(affected_hours))
            sums = self.sums.read_period(
                affected_period.with_lookback(max_window_hours)
            )
            errors = quality.compute_rolling_error(
                sums, affected_period, self.config.error_hours
            )
            self.errors.add(
                errors.filter("n_preds > 0").filter(
                    is_in_set(hour_number("as_of"), affected_hours)
                ),
                batch,
            )

    def read(self) -> DataFrame:
        """Return the error metrics for every window with at least one prediction-actual pair."""
        return self.errors.read()


class PerformanceStream(PairStream):
    """Evaluates forecast performance for every hour of a period from streaming predictions and actual counts.

    Either input may arrive late, and counts may be corrected or retracted, so each batch re-reads the pairs
    within a day of its own hours. Longer windows are computed from stored hourly summaries.
    """

    def __init__(
        self,
        workspace: Workspace,
        period: Period,
        config: MonitorConfig = DEFAULTS.monitor,
    ):
        super().__init__(workspace, "performance")
        self.period, self.config = period, config
        self.summaries = Table(self.folder.child("summaries"))
        metrics_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in performance_types(config).items()
        )
        schema = f"as_of timestamp_ntz, {metrics_ddl}, performance_degraded boolean, revision bigint"
        self.verdicts = MergedTable(
            self.folder.child("verdicts"),
            schema,
            "as_of",
            _make_deduplicator("as_of", by="revision"),
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Store a micro-batch and upsert the affected performance results. Each step is idempotent."""
        super().apply(batch_df, batch)
        hours = _collect_distinct_hours(
            batch_df.filter(self.period.holds("hour_ts")), "hour_ts"
        )
        if hours and not self.verdicts.history.has(batch):
            self._summarise(hours)
            self._judge(
                _get_affected_hours(
                    hours, range(self.config.longest_window), self.period
                ),
                batch,
            )

    def _zone_findings(self, pairs: DataFrame, period: Period) -> DataFrame:
        """Compute zone alerts, partitioning by zone to avoid a second shuffle. Hot zones are pre-aggregated by hour."""
        hot_zones = [
            zone
            for (zone,) in find_hot_keys(
                pairs.groupBy("zone_id").count(), ["zone_id"], MAX_DEALT_ROWS
            )
        ]
        is_hot = col("zone_id").isin(hot_zones)
        findings = quality.zone_findings(
            repartition_by_row_count(pairs.filter(~is_hot), pairs.count(), "zone_id"),
            period,
            self.config,
        )
        return (
            findings.union(
                quality.zone_findings(pairs.filter(is_hot), period, self.config)
            )
            if hot_zones
            else findings
        )

    def _summarise(self, hours: set[int]) -> None:
        max_window_hours = max(
            self.config.calibration_hours, self.config.bias_streak_hours
        )
        affected_hours = _get_affected_hours(
            hours, range(max_window_hours), self.period
        )
        input_hours = _get_affected_hours(
            hours, range(1 - max_window_hours, max_window_hours), self.period
        )
        pairs = materialize(self.pairs.read_hours(input_hours).filter(is_valid_pair()))
        findings = self._zone_findings(
            pairs, Period.of_hours(min(input_hours), max(input_hours))
        )
        alert_counts = findings.groupBy(col("as_of").alias("hour_ts")).agg(
            count_if("biased").alias("zones_with_bias_alert"),
            count_if("miscalibrated").alias("zones_with_calibration_alert"),
        )
        is_affected = is_in_set(hour_number("hour_ts"), affected_hours)
        summaries = (
            quality.compute_hourly_quality(pairs)
            .join(alert_counts, "hour_ts", "full")
            .filter(is_affected)
        )
        if self.summaries.exists():
            summaries = summaries.unionByName(
                self.summaries.read().filter(~is_affected)
            )
        self.summaries.replace(summaries)

    def _judge(self, hours: set[int], batch: str) -> None:
        summaries = self.summaries.read()
        count_cols = ["zones_with_bias_alert", "zones_with_calibration_alert"]
        metrics = (
            quality.compute_overall_quality(
                summaries.filter("n > 0"),
                Period.of_hours(min(hours), max(hours)),
                self.config,
            )
            .filter(is_in_set(hour_number("as_of"), hours))
            .join(
                summaries.select(col("hour_ts").alias("as_of"), *count_cols),
                "as_of",
                "left",
            )
            .fillna(0, count_cols)
        )
        revision = lit(self.verdicts.history.next_number()).cast("long")
        self.verdicts.add(
            metrics.withColumns(
                {"performance_degraded": has_degraded(), "revision": revision}
            ),
            batch,
        )

    def read(self) -> DataFrame:
        """Return one result per hour of the period. Hours with no contributing data have null errors and no alert."""
        hour_spine = self.period.spine(self.folder.spark).select(
            hour_start("hour").alias("as_of")
        )
        count_cols = [
            name
            for name, dtype in performance_types(self.config).items()
            if dtype == "bigint"
        ]
        return (
            hour_spine.join(self.verdicts.read().drop("revision"), "as_of", "left")
            .fillna(0, count_cols)
            .fillna(False)
        )


class DailyPsiStream:
    """Computes the population stability index (PSI) per date and numeric feature from predictions alone.

    Bin counts use a streaming aggregation with one state row per date and feature. The state is small
    enough to retain indefinitely, so late-arriving rows are never dropped.
    """

    def __init__(
        self,
        workspace: Workspace,
        snapshot: Snapshot,
        config: MonitorConfig = DEFAULTS.monitor,
    ):
        self.folder = workspace.root.child("streams/daily_psi")
        self.histograms = snapshot.histograms(config.numeric_features)
        self.config = config
        self.scores = Table(
            self.folder.child("scores"),
            "log_date date, feature string, n_values bigint, psi double, breached boolean",
        )

    def start(
        self, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream. Without an ``interval``, process all available data and stop."""
        features = strip_feature_prefix(predictions).withColumn(
            "log_date", col("target_ts").cast("date")
        )
        scores = self.histograms.compare(
            self.histograms.count(features, ["log_date"])
        ).select(
            "log_date",
            "feature",
            "n_values",
            "psi",
            is_psi_breached(self.config).alias("breached"),
        )
        return start_stream(
            scores,
            self.folder.child("checkpoint"),
            self.apply,
            interval,
            output_mode="update",
        )

    def apply(self, scores: DataFrame, batch: str) -> None:
        """Upsert scores. Counts only grow, so the highest ``n_values`` is the latest and replays are idempotent."""
        combined_scores = self.scores.read_or_empty().union(scores)
        self.scores.replace(
            latest_per_key(combined_scores, ["log_date", "feature"], "n_values"), batch
        )

    def read(self) -> DataFrame:
        """Return the current PSI scores."""
        return self.scores.read_or_empty()


class RetrainGateStream:
    """Schedules retraining attempts from alert records that arrive in ``alert_id`` order.

    Decisions are final: a record is considered only if its ``as_of`` exceeds all earlier ones for its model.
    A state table tracks each model's latest hour, last attempt time and attempt count.
    ``events_reader`` returns the current retraining events, of which only promotions are used.
    """

    def __init__(
        self,
        workspace: Workspace,
        events_reader: Callable[[], DataFrame],
        config: RetrainConfig = DEFAULTS.retrain,
    ):
        self.folder = workspace.root.child("streams/retrain_gate")
        self.events, self.config = events_reader, config
        self.cooldowns = Table(
            self.folder.child("cooldowns"),
            "model_id bigint, newest timestamp_ntz, last_attempt timestamp_ntz, n_attempts int",
        )
        self.attempts = Table(
            self.folder.child("attempts"),
            "model_id bigint, attempt_no int, as_of timestamp_ntz, alert_id bigint",
        )

    def start(self, alerts: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the stream. Without an ``interval``, process all available data and stop."""
        gate_inputs = alerts.select(
            "model_id", "alert_id", "as_of", "retrain_trigger_fired"
        )
        return start_stream(
            gate_inputs, self.folder.child("checkpoint"), self.apply, interval
        )

    def apply(self, alerts: DataFrame, batch: str) -> None:
        """Record the allowed attempts. Cooldowns are committed last so a replay starts from the same state."""
        if self.cooldowns.history.has(batch):
            return
        state = self.cooldowns.read_or_empty()
        as_of = col("as_of")
        records = with_range_blocks(alerts, "model_id", "alert_id")
        alerts_with_state = max_before(
            records, ["model_id"], ["alert_id"], as_of, "seen"
        ).join(state, "model_id", "left")
        is_newer = as_of > greatest("seen", "newest")
        cooldown_elapsed = as_of - col("last_attempt") >= timedelta(
            hours=self.config.attempt_cooldown_hours
        )
        triggers = alerts_with_state.filter(
            col("retrain_trigger_fired")
            & coalesce(is_newer & cooldown_elapsed, lit(True))
        )

        allowed = compute_gate_decisions(
            triggers.drop(BLOCK), self.events(), self.config
        ).filter("should_attempt")
        attempt_no = zeroifnull("n_attempts") + row_number().over(
            Window.partitionBy("model_id").orderBy("as_of")
        )
        attempts = checkpoint(
            allowed.select(
                "model_id", attempt_no.alias("attempt_no"), "as_of", "alert_id"
            )
        )
        self.attempts.append(attempts, batch)

        attempt_updates = attempts.selectExpr(
            "model_id", "as_of AS last_attempt", "attempt_no AS n_attempts"
        )
        state_updates = records.selectExpr("model_id", "as_of AS newest").unionByName(
            attempt_updates, allowMissingColumns=True
        )
        max_exprs = (F.max(name).alias(name) for name in state.columns[1:])
        self.cooldowns.replace(
            state.unionByName(state_updates).groupBy("model_id").agg(*max_exprs), batch
        )

    def read(self) -> DataFrame:
        """Return the retraining attempts scheduled so far."""
        return self.attempts.read_or_empty()
