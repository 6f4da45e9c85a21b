"""Storage layout of the tables, models and state for one forecast."""

from __future__ import annotations

from pyspark.sql import SparkSession

from zonecast.session import create_scratch_folder
from zonecast.sources import schemas
from zonecast.sources.demand_store import DemandStore
from zonecast.sources.files import Folder
from zonecast.sources.monitoring_state import (
    CorrelationBaseline,
    MetricsTable,
    StreakState,
)
from zonecast.sources.prediction_log import PredictionLog
from zonecast.sources.registry import ModelRegistry
from zonecast.sources.snapshots import SnapshotStore
from zonecast.sources.stores import (
    CSV,
    JSON_LINES,
    TEXT_CSV,
    Grain,
    PartitionedTable,
    Table,
)


class Workspace:
    """The root storage folder, which must be accessible to all executors.

    ``grain`` sets the granularity of new date-partitioned tables. Reading specific hours scans the whole
    partitions that contain them, so use ``day`` for large tables.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "month"):
        self.spark = spark
        self.root = Folder(spark, path)
        self.grain = grain
        subdir = self.root.child

        self.trips = PartitionedTable(
            subdir("raw/trips"), schemas.TRIP_RECORDS, "file_month"
        )
        self.delivered_trips = PartitionedTable(
            subdir("raw/delivered_trips"), schemas.LANDED_DELIVERY, "file_month"
        )
        self.delivery_reports = Table(
            subdir("raw/delivery_reports"), schemas.DELIVERY_REPORTS, JSON_LINES
        )
        self.zone_list = Table(subdir("raw/zones"), schemas.ZONE_LOOKUP, TEXT_CSV)
        self.weather_lines = Table(subdir("raw/weather"), schemas.WEATHER_LINES, CSV)
        self.weather_archive = Table(
            subdir("raw/weather_archive"), schemas.WEATHER_ARCHIVE, CSV
        )
        self.rejected_payloads = Table(
            subdir("raw/rejected_payloads"),
            "payload_id bigint, reason string",
            JSON_LINES,
        )

        self.training_features = Table(subdir("processed/training_features"))
        self.production_demand = Table(subdir("processed/production_demand"))
        self.weather_cache = Table(subdir("processed/weather_cache"))

        self.registry = ModelRegistry(subdir("models"))
        self.model_versions = Table(subdir("models/promotions"))
        self.tuned_models = ModelRegistry(subdir("tuning/models"))
        self.tuning_results = Table(
            subdir("tuning/results"), schemas.TUNING_RESULTS, JSON_LINES
        )
        self.snapshots = SnapshotStore(subdir("reference/snapshots"))
        self.correlation_baseline = CorrelationBaseline(
            subdir("reference/correlation_baseline")
        )

        self.demand = DemandStore(subdir("serving/demand"), grain)
        self.predictions = PredictionLog(subdir("serving/predictions"))
        self.request_reports = Table(subdir("serving/request_reports"))
        self.rescored = PartitionedTable(
            subdir("serving/rescored"), schemas.PREDICTION_LOG, "model_version"
        )

        self.metrics = MetricsTable(subdir("monitoring/metrics"), grain)
        self.alerts = Table(subdir("monitoring/alerts"), schemas.ALERT_LOG, JSON_LINES)
        self.streaks = StreakState(subdir("monitoring/bias_streaks"))
        self.retrain_events = Table(
            subdir("monitoring/retrain_events"), schemas.RETRAIN_EVENTS, JSON_LINES
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared checkpoint folder for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "workspace").path)

    def superseded(self) -> list[str]:
        """Return the unreferenced data folders of frequently rewritten tables. No job deletes them."""
        tables = (
            self.trips,
            self.training_features,
            self.production_demand,
            self.demand,
            self.rescored,
        )
        history_tables = (self.metrics, self.alerts, self.retrain_events)
        return [
            path for table in (*tables, *history_tables) for path in table.superseded()
        ]
