"""Command-line interface with one subcommand per job, all sharing a workspace directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial, reduce
from itertools import product
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import DEFAULTS, FIRST_SNAPSHOT_TAG, Settings
from zonecast.errors import DataError, NotStoredError
from zonecast.functions.clock import HOUR, Period
from zonecast.operators.records import get_latest_events
from zonecast.operators.samples import latest_gauges
from zonecast.operators.trips import compute_trip_quality
from zonecast.plans import (
    closed_loop,
    export,
    feature_tables,
    ingest,
    monitoring,
    retraining,
    scoring,
    training,
    tuning,
)
from zonecast.plans.end_to_end import run_end_to_end
from zonecast.queries.catalog import QUERIES
from zonecast.session import build_session
from zonecast.sources import deliveries
from zonecast.sources.files import Folder
from zonecast.sources.schemas import TABLES
from zonecast.sources.tables import compute_files_fingerprint, read_as_delivered
from zonecast.sources.workspace import Workspace
from zonecast.streaming import demand, monitors
from zonecast.streaming.runner import ParquetStreamSource

SHOWN_ROWS = 50

_OPTIONS: dict[str, dict[str, Any]] = {
    "--months": {
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "default: all that are delivered",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "first hour; default: start of the production months",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "end, excluded; default: end of the production months",
    },
    "--every": {
        "type": int,
        "default": 1,
        "metavar": "HOURS",
        "help": "hours between evaluations",
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "default: the current hour"},
    "--restart": {
        "action": "store_true",
        "help": "start from the first hour instead of resuming",
    },
    "--causal": {
        "action": "store_true",
        "help": "use a correlation baseline only once its hours have passed",
    },
    "--max-leaves": {"type": int, "nargs": "+", "default": [15, 63], "metavar": "N"},
    "--min-leaf-rows": {
        "type": int,
        "nargs": "+",
        "default": [20, 100],
        "metavar": "N",
    },
    "--file": {
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("YYYY-MM", "PATH"),
    },
    "--json": {
        "metavar": "PATH",
        "help": "read one snapshot from a JSON document instead",
    },
    "--output": {
        "metavar": "PATH",
        "help": "write the result as Parquet instead of showing it",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '30 seconds'; default: catch up and stop"
    },
    "version": {"type": int},
    "path": {},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": ", ".join(QUERIES)},
    "stream": {
        "choices": (
            "demand",
            "actuals",
            "predictions",
            "pairs",
            "bias",
            "error",
            "performance",
            "psi",
            "gate",
        )
    },
    "inbox": {
        "help": "folder with a subfolder of arriving Parquet files per input table"
    },
}
_COMMANDS: dict[Callable[[Jobs], Any], tuple[str, ...]] = {}


def _command(*options: str) -> Callable:
    def register(job: Callable[[Jobs], Any]) -> Callable[[Jobs], Any]:
        _COMMANDS[job] = options
        return job

    return register


class Jobs:
    """Subcommand handlers bound to a SparkSession and the parsed CLI arguments."""

    def __init__(
        self, spark: SparkSession, arguments: argparse.Namespace, settings: Settings
    ):
        self.spark = spark
        self.arguments = arguments
        self.settings = settings

    def _required(self, option: str) -> str:
        value = getattr(self.arguments, option)
        if not value:
            raise DataError(f"this command needs --{option}")
        return value

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, self._required("workspace"), self.arguments.grain)

    def _input(self, table_name: str, months: Sequence[str] | None = None) -> DataFrame:
        """Read an input table from its raw source files if specified, otherwise from the data directory."""
        args = self.arguments
        feature_config = self.settings.features
        if table_name == "trip_records" and args.trip_files:
            months = months or (
                *feature_config.training_months,
                *feature_config.production_months,
            )
            return deliveries.read_trip_files(self.spark, args.trip_files, months)
        if table_name == "zone_lookup" and args.zone_csv:
            return deliveries.read_zone_csv(self.spark, args.zone_csv)
        if table_name == "weather_lines" and args.weather_csv:
            return deliveries.read_weather_csv(self.spark, dict(args.weather_csv))
        return read_as_delivered(self.spark, self._required("data"), table_name)

    def _period(self) -> Period:
        args = self.arguments
        default_period = Period.spanning(self.settings.features.production_months)
        return Period(
            args.start or default_period.start,
            args.end or default_period.end,
            getattr(args, "every", 1),
        )

    def _served(self, period: Period) -> tuple[DataFrame, DataFrame]:
        return self.workspace.predictions.read(
            period
        ), self.workspace.demand.read_period(period)

    @_command("--months")
    def land_trips(self) -> DataFrame:
        """Ingest monthly trips after validating their columns, and report data quality per month."""
        trips_df = self._input("trip_records", self.arguments.months)
        return compute_trip_quality(
            ingest.land_trips(self.workspace, trips_df, self.arguments.months)
        )

    @_command("--file")
    def land_files(self) -> DataFrame:
        """Ingest monthly trip files, normalizing column names and types to one schema, and report on each file."""
        ingest.land_deliveries(self.workspace, dict(self.arguments.file))
        return self.workspace.delivery_reports.read_or_empty()

    @_command()
    def land_zones(self) -> DataFrame:
        """Ingest the zone lookup table and store it as CSV."""
        zones_df = self._input("zone_lookup")
        return ingest.land_zone_list(
            self.workspace, zones_df, compute_files_fingerprint(zones_df)
        )

    @_command()
    def land_payloads(self) -> DataFrame:
        """Parse the weather archive's JSON responses into hourly CSV rows and list the rejected payloads."""
        payloads_df = self._input("weather_payloads")
        return ingest.land_weather_payloads(
            self.workspace, payloads_df, compute_files_fingerprint(payloads_df)
        )

    @_command()
    def build(self) -> DataFrame:
        """Build and register a champion model and its reference snapshot from raw trips, skipping unchanged stages."""
        trips_df = self._input("trip_records", self.settings.features.training_months)
        zones_df = self._input("zone_lookup")
        weather_df = self._input("weather_lines")
        return training.build_offline(
            self.workspace, trips_df, zones_df, weather_df, self.settings
        )

    @_command()
    def build_production(self) -> None:
        """Write the dense demand table for the production months and the weather cache used for scoring."""
        feature_config = self.settings.features
        weather_df = self._input("weather_lines")
        trips_df = self._input("trip_records", feature_config.production_months)
        feature_tables.write_production_demand(
            self.workspace, trips_df, weather_df, feature_config
        )
        feature_tables.write_weather_cache(self.workspace, weather_df)

    @_command()
    def seed_demand(self) -> None:
        """Seed the demand store with the counts from the training feature table."""
        ingest.seed_demand(self.workspace, self.workspace.training_features.read())

    @_command()
    def load_posts(self) -> None:
        """Upsert posted counts into the demand store, resuming any interrupted run."""
        posts_df = self._input("demand_posts")
        ingest.load_posts(self.workspace, posts_df, compute_files_fingerprint(posts_df))

    @_command()
    def load_predictions(self) -> None:
        """Append externally generated predictions to the prediction log."""
        predictions_df = self._input("prediction_log")
        ingest.load_predictions(
            self.workspace, predictions_df, compute_files_fingerprint(predictions_df)
        )

    @_command("--json")
    def load_snapshots(self) -> str:
        """Import externally generated reference snapshots and set the latest as current."""
        if self.arguments.json:
            frozen_at = (
                Period.spanning(self.settings.features.production_months).start - HOUR
            )
            tables = deliveries.read_snapshot_json(
                self.spark, self.arguments.json, FIRST_SNAPSHOT_TAG, frozen_at
            )
        else:
            tables = self._input("reference_profiles"), self._input("reference_zones")
        self.workspace.snapshots.import_all(*tables)
        return f"snapshot {self.workspace.snapshots.load().tag} is current"

    @_command("--start", "--end", "--restart")
    def score(self) -> scoring.ScoringReport:
        """Score every zone and hour in a period with the champion, log the predictions and record the actuals."""
        config = self.settings.features
        weather_df = self.workspace.weather_cache.read()
        trips_df = self._input("trip_records", config.production_months)
        return scoring.score_hours(
            self.workspace,
            trips_df,
            weather_df,
            self._period(),
            config,
            self.arguments.restart,
        )

    @_command("--output")
    def answer_requests(self) -> DataFrame:
        """Score batch requests using the demand store and log every prediction."""
        requests_df = self._input("score_requests")
        workspace = self.workspace
        feature_inputs = workspace.demand.read(), workspace.weather_cache.read()
        return scoring.score_requests(
            workspace,
            requests_df,
            *feature_inputs,
            self.settings.features,
            compute_files_fingerprint(requests_df),
        )

    @_command("--start", "--end")
    def seed_baseline(self) -> DataFrame:
        """Store the correlation baseline of a range's first days, unless one is stored."""
        period = monitoring.get_baseline_period(self._period(), self.settings.monitor)
        pairs_df = monitoring.load_champion_pairs(
            self.workspace, *self._served(period), period
        )
        return monitoring.seed_baseline(
            self.workspace, pairs_df, period, self.settings.monitor
        )

    @_command("--start", "--end", "--every")
    def backtest(self) -> monitoring.MonitoringReport:
        """Run and record all drift and quality checks for each hour of a historical period."""
        period = self._period()
        config = self.settings.monitor
        serving_dfs = self._served(period.with_lookback(config.longest_window))
        return monitoring.run_backtest(
            self.workspace,
            *serving_dfs,
            self.workspace.snapshots.load(),
            period,
            config,
        )

    @_command("--as-of")
    def monitor(self) -> monitoring.MonitoringReport | None:
        """Run and record the checks for one hour, continuing bias streaks from the previous run."""
        as_of = self.arguments.as_of or datetime.now()
        config = self.settings.monitor
        serving_dfs = self._served(monitoring.get_scheduled_lookback(as_of, config))
        return monitoring.run_scheduled(
            self.workspace, *serving_dfs, self.workspace.snapshots.load(), as_of, config
        )

    @_command("--as-of")
    def retrain(self) -> retraining.Attempt:
        """Train a challenger on recent prediction-actual pairs and promote it if it clearly beats the champion."""
        lookback = Period.trailing(
            self.arguments.as_of or datetime.now(), self.settings.retrain.lookback_hours
        )
        serving_dfs = self._served(Period(lookback.start, datetime.max))
        return retraining.run_retrain_cycle(
            self.workspace, *serving_dfs, lookback.end - HOUR, self.settings
        )

    @_command("--as-of", "--max-leaves", "--min-leaf-rows", "--output")
    def tune(self) -> DataFrame:
        """Grid-search tree hyperparameters on recent data and save the best model without promoting it."""
        args = self.arguments
        model_config = self.settings.model
        lookback = Period.trailing(
            args.as_of or datetime.now(), self.settings.retrain.lookback_hours
        )
        pairs_df = monitoring.load_champion_pairs(
            self.workspace, *self._served(lookback), lookback
        )
        param_grid = product(args.max_leaves, args.min_leaf_rows)
        candidates = [
            replace(model_config, max_leaves=leaves, min_leaf_rows=rows)
            for leaves, rows in param_grid
        ]
        return tuning.tune(
            self.workspace, pairs_df, lookback.end - HOUR, candidates, self.settings
        )

    @_command("--start", "--end", "--every", "--causal")
    def closed_loop(self) -> closed_loop.LoopReport:
        """Backtest a period, retraining and promoting models when monitoring triggers it and the gate allows."""
        period = self._period()
        snapshot = self.workspace.snapshots.load()
        serving_dfs = self._served(period.with_lookback(self.settings.lookback_hours))
        causal = self.arguments.causal
        return closed_loop.run_closed_loop(
            self.workspace, *serving_dfs, snapshot, period, self.settings, causal=causal
        )

    @_command("version", "--as-of")
    def roll_back(self) -> None:
        """Roll back to an earlier model version and its reference snapshot."""
        retraining.roll_back(
            self.workspace, self.arguments.version, self.arguments.as_of
        )

    @_command("--start", "--end", "--output")
    def versions(self) -> DataFrame:
        """Report the active model version for each hour, with its error, bias alerts and drift."""
        period = self._period()
        config = self.settings.monitor
        serving_dfs = self._served(period.with_lookback(config.drift_hours))
        return monitoring.build_version_timeline(
            self.workspace, *serving_dfs, period, config
        )

    @_command("--output")
    def run_all(self) -> DataFrame:
        """Build the champion, then score and monitor the production months, skipping completed stages."""
        input_dfs = map(self._input, ("trip_records", "zone_lookup", "weather_lines"))
        return run_end_to_end(self.workspace, *input_dfs, self.settings)

    @_command("path")
    def export(self) -> str:
        """Export the metric and retraining history as OpenMetrics text and list the output files in order."""
        history_dfs = (
            self.workspace.metrics.read(),
            self.workspace.retrain_events.read_or_empty(),
        )
        export.export_openmetrics(*history_dfs, self.arguments.path)
        return "\n".join(export.exported_files(Folder(self.spark, self.arguments.path)))

    @_command("--output")
    def gauges(self) -> DataFrame:
        """Report the latest value of every metric series."""
        return latest_gauges(
            self.workspace.metrics.read(), self.workspace.alerts.read_or_empty()
        )

    @_command()
    def tidy(self) -> str:
        """Compact small files in the demand store and the logs, and list the superseded directories."""
        self.workspace.demand.compact()
        self.workspace.alerts.compact()
        self.workspace.retrain_events.compact()
        return "\n".join(self.workspace.superseded())

    @_command("stream", "inbox", "--interval")
    def stream(self) -> None:
        """Run a streaming query that updates a workspace table from incoming files."""
        start, *tables = self._stream_job(self.arguments.stream)
        sources = (
            ParquetStreamSource(
                Folder(self.spark, self.arguments.inbox).child(table), TABLES[table]
            )
            for table in tables
        )
        start(
            *(source.stream() for source in sources), interval=self.arguments.interval
        ).awaitTermination()

    def _stream_job(self, stream_name: str) -> tuple:
        """Return the stream's start function, followed by the names of its input tables."""
        workspace = self.workspace
        config = self.settings.monitor
        period = Period.spanning(self.settings.features.production_months)
        match stream_name:
            case "demand":
                return demand.HourlyDemandStream(workspace).start, "trip_records"
            case "actuals":
                return partial(demand.start_actuals_stream, workspace), "demand_posts"
            case "predictions":
                return (
                    partial(demand.start_prediction_stream, workspace),
                    "prediction_log",
                )
            case "pairs":
                return (
                    demand.PairStream(workspace).start,
                    "prediction_log",
                    "demand_posts",
                )
            case "bias":
                return (
                    monitors.BiasStreakStream(
                        workspace, workspace.demand.read_period, config
                    ).start,
                    "prediction_log",
                )
            case "error":
                error_stream = monitors.RollingErrorStream(
                    workspace, workspace.demand.read_period, period, config
                )
                return error_stream.start, "prediction_log"
            case "performance":
                return (
                    monitors.PerformanceStream(workspace, period, config).start,
                    "prediction_log",
                    "demand_posts",
                )
            case "psi":
                return (
                    monitors.DailyPsiStream(
                        workspace, workspace.snapshots.load(), config
                    ).start,
                    "prediction_log",
                )
        gate_stream = monitors.RetrainGateStream(
            workspace,
            lambda: get_latest_events(workspace.retrain_events.read_or_empty()),
            self.settings.retrain,
        )
        return gate_stream.start, "alert_log"

    @_command("query", "--output")
    def report(self) -> DataFrame:
        """Run a predefined query against the data directory."""
        return QUERIES[self.arguments.query](self.spark, self._required("data"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "zonecast",
        description="Forecast hourly demand per zone and watch the forecast.",
    )
    add = parser.add_argument
    add(
        "--workspace",
        metavar="PATH",
        help="shared folder for everything the jobs store",
    )
    add(
        "--data",
        metavar="PATH",
        help="folder of input tables, each named <table>.parquet",
    )
    add(
        "--trip-files",
        metavar="PATTERN",
        help="monthly Parquet files, with {month} in their path",
    )
    add("--zone-csv", metavar="PATH", help="the published zone list")
    add(
        "--weather-csv",
        nargs=2,
        action="append",
        metavar=("SOURCE", "PATH"),
        help="training or production weather",
    )
    add(
        "--settings",
        type=Path,
        metavar="FILE",
        help="TOML file that overrides the default settings",
    )
    add(
        "--set",
        action="append",
        default=[],
        metavar="SECTION.NAME=VALUE",
        help="override one setting",
    )
    add(
        "--grain",
        choices=("month", "day"),
        default="month",
        help="partitioning of new merged tables",
    )
    add(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine rather than on the submitting cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(job=job, output=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand. Exit with an error message and status 1 on invalid or missing input data."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    overrides = [args.settings.read_text()] if args.settings else []
    try:
        settings = reduce(Settings.overridden, [*overrides, *args.set], DEFAULTS)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonecast").setLevel(logging.INFO)

    spark = build_session(f"zonecast {args.job.__name__}", args.local_cores)
    try:
        result = args.job(Jobs(spark, args, settings))
    except (DataError, NotStoredError) as error:
        raise SystemExit(f"zonecast: {error}") from error
    if args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(SHOWN_ROWS, truncate=40)
    elif result is not None:
        print(result)
