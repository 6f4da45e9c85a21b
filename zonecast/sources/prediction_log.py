"""Append-only prediction log, partitioned by target date."""

from __future__ import annotations

import logging
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from zonecast.errors import NotStoredError
from zonecast.functions.clock import Period
from zonecast.session import create_local_dataframe, write_partitioned
from zonecast.sources.files import Folder
from zonecast.sources.schemas import PREDICTION_LOG
from zonecast.sources.stores import Commit, CommitLog

log = logging.getLogger(__name__)


class PredictionLog:
    """Predictions stored as Parquet, partitioned as ``log_date=<date>/commit=<id>``.

    Reads exclude uncommitted appends. The latest commit's metadata lists those few appends, so readers
    need neither the commit history nor a list of all successful appends.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.history = CommitLog(folder)

    def create(self) -> PredictionLog:
        """Create an empty log if none exists, so it can be read before the first append."""
        self.folder.create()
        return self

    def append(
        self,
        df: DataFrame,
        batch: str = "",
        max_attempts: int = 3,
        repeat: bool = False,
    ) -> None:
        """Append predictions exactly once, even if the write is retried or the named batch is resent.

        ``repeat`` appends an already committed batch again, e.g. when deliberately rescoring hours.
        The rebalance hint produces evenly sized files per date, splitting skewed dates across several files.
        """
        if not repeat and self.history.has(batch):
            return
        rebalanced_df = df.withColumn("log_date", col("target_ts").cast("date")).hint(
            "rebalance", "log_date"
        )
        for attempt in range(1, max_attempts + 1):
            try:
                with self.history.publish(
                    batch, schema=df.schema.toNullable().jsonValue()
                ) as commit:
                    commit.note["abandoned"] = self._begin(commit)
                    output_df = rebalanced_df.withColumn(
                        "commit", lit(commit.folder_name)
                    )
                    write_partitioned(
                        output_df, ["log_date", "commit"], self.folder.path, "append"
                    )
                return
            except (Py4JJavaError, PySparkException):
                if attempt == max_attempts:
                    raise
                log.warning(
                    "appending to the prediction log failed; trying again (%d of %d)",
                    attempt + 1,
                    max_attempts,
                )

    def _begin(self, commit: Commit) -> list[str]:
        """Create a start marker for this append and return the IDs of all earlier uncommitted appends."""
        marker_dir = self.folder.child(f"_appends/{commit.number}")
        latest = self.history.latest()
        abandoned = (
            self.history.note(latest)["abandoned"] if latest else []
        ) + marker_dir.names()
        marker_dir.child(commit.folder_name).create()
        return abandoned

    def read(self, period: Period | None = None) -> DataFrame:
        """Read committed predictions with their ``log_date``. Partitions outside ``period`` are pruned before listing."""
        if not self.folder.exists():
            raise NotStoredError(f"there is no prediction log at {self.folder.path}")
        latest = self.history.latest()
        metadata = self.history.note(latest) if latest else {}
        data_schema = (
            StructType.fromJson(metadata["schema"]).toDDL()
            if latest
            else PREDICTION_LOG
        )
        schema = f"{data_schema}, log_date date"
        paths = [self.folder.path] if period is None else self._date_folders(period)
        if not latest or not paths:
            return create_local_dataframe(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(f"{schema}, commit string").option(
            "basePath", self.folder.path
        )
        is_committed = (col("commit") <= latest.folder_name) & ~col("commit").isin(
            metadata["abandoned"]
        )
        df = reader.parquet(*paths).filter(is_committed).drop("commit")
        return df if period is None else df.filter(period.holds("target_ts"))

    def _date_folders(self, period: Period) -> list[str]:
        first, last = (
            f"log_date={ts.date()}"
            for ts in (period.start, period.end - timedelta.resolution)
        )
        return [
            self.folder.child(name).path
            for name in self.folder.names()
            if first <= name <= last
        ]
