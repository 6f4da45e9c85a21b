"""What monitoring keeps between runs: metric rows, the correlation baseline and bias streaks."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame

from zonecast.operators.records import get_latest_metrics
from zonecast.sources.files import Folder
from zonecast.sources.stores import DatedTable, Grain, CommitLog, Table


class MetricsTable(DatedTable):
    """Wide metrics table with one row per model and evaluated hour."""

    def __init__(self, folder: Folder, grain: Grain = "month"):
        super().__init__(
            folder,
            "model_id bigint, as_of timestamp_ntz, write_id bigint",
            "as_of",
            grain,
        )

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Upsert whole rows, keeping the highest ``write_id``. Columns missing on either side are filled with null."""
        self.merge(
            df,
            lambda stored, new: get_latest_metrics(
                stored.unionByName(new, allowMissingColumns=True)
            ),
            batch,
        )


class CorrelationBaseline(Table):
    """Correlation baseline for the current champion. Archived baselines remain on disk."""

    _ARCHIVED = "archived"

    def __init__(self, folder: Folder):
        super().__init__(folder, "feature string, n_values bigint, rho double")

    def exists(self) -> bool:
        """Return whether an active baseline exists."""
        return super().exists() and not self.history.is_current(self._ARCHIVED)

    def archive(self) -> None:
        """Deactivate the baseline and record its data paths in the commit log."""
        if self.exists():
            self.history.record(self._ARCHIVED, folders=self.paths())


class StreakState:
    """State store for the active bias streaks after each evaluated hour.

    Each run starts from the previous hour's state, so reruns are idempotent and cannot extend a streak.
    """

    _CLEARED = "cleared"

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.history = CommitLog(folder)

    def save(self, hour: int, streaks_df: DataFrame) -> None:
        """Save the active streaks for the given hour number."""
        with self.history.publish(str(hour)) as commit:
            streaks_df.select("zone_id", "hour", "streak_hours").write.parquet(
                self.history.data(commit).path
            )

    def after(self, hour: int) -> DataFrame | None:
        """Return the active streaks at ``hour``, or ``None`` if it has not been evaluated since the last reset."""
        for commit in takewhile(
            lambda commit: commit.batch != self._CLEARED, self.history.newest_first()
        ):
            if commit.batch == str(hour):
                reader = self.spark.read.schema(
                    "zone_id bigint, hour bigint, streak_hours int"
                )
                return reader.parquet(self.history.data(commit).path)
        return None

    def clear(self) -> None:
        """Reset the state so the next run starts with no streaks."""
        if self.history.latest():
            self.history.record(self._CLEARED)
