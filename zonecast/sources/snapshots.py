"""Reference snapshots stored by tag, with a pointer to the current snapshot."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zonecast.config import TARGET
from zonecast.errors import DataError, NotStoredError
from zonecast.operators.profile import Snapshot
from zonecast.session import run_concurrently
from zonecast.sources.files import Folder
from zonecast.sources.schemas import REFERENCE_CATEGORIES, TABLES
from zonecast.sources.stores import CommitLog, PartitionedTable


class SnapshotStore:
    """Snapshot storage partitioned by tag, so saving one tag does not affect the others.

    The pointer is updated last, so it never references a partially written snapshot.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.profiles = PartitionedTable(
            folder.child("profiles"), TABLES["reference_profiles"], "snapshot_tag"
        )
        self.zones = PartitionedTable(
            folder.child("zones"), TABLES["reference_zones"], "snapshot_tag"
        )
        self.categories = PartitionedTable(
            folder.child("categories"), REFERENCE_CATEGORIES, "snapshot_tag"
        )
        self.pointer = CommitLog(folder.child("current"))

    def _write(
        self, profiles: DataFrame, zones: DataFrame, tags: Collection[str]
    ) -> None:
        run_concurrently(
            self.folder.spark,
            lambda: self.profiles.replace_partitions(profiles, tags),
            lambda: self.zones.replace_partitions(
                zones.filter(col("snapshot_tag").isin(*tags)), tags
            ),
        )

    def save(
        self, snapshot: Snapshot, metadata: dict[str, Any], batch: str = ""
    ) -> None:
        """Store a new snapshot and make it the current one."""
        tag_col = lit(snapshot.tag).alias("snapshot_tag")
        self._write(
            snapshot.profiles.select(tag_col, "*"),
            snapshot.zones.select(tag_col, "*"),
            [snapshot.tag],
        )
        if snapshot.categories is not None:
            self.categories.replace_partitions(
                snapshot.categories.select(tag_col, "*"), [snapshot.tag]
            )
        self.pointer.record(batch, tag=snapshot.tag, metadata=metadata)

    def import_all(self, profiles: DataFrame, zones: DataFrame) -> None:
        """Import external snapshots and make the latest by ``frozen_at`` current, breaking ties by greatest tag."""
        tag_rows = (
            profiles.groupBy("snapshot_tag")
            .agg(F.max("frozen_at").alias("frozen_at"))
            .collect()
        )
        if tag_rows:
            self._write(profiles, zones, [row.snapshot_tag for row in tag_rows])
            self.pointer.record(
                tag=max((row.frozen_at, row.snapshot_tag) for row in tag_rows)[1],
                metadata={},
            )

    def make_current(self, tag: str) -> None:
        """Make a previously stored snapshot the current one."""
        self.pointer.record(tag=self.load(tag).tag, metadata=self.metadata(tag))

    def current_tag(self) -> str:
        """Return the tag of the current snapshot."""
        latest = self.pointer.latest()
        if latest is None:
            raise NotStoredError(
                f"no reference snapshot is stored at {self.folder.path}"
            )
        return self.pointer.note(latest)["tag"]

    def metadata(self, tag: str) -> dict[str, Any]:
        """Return metadata about the snapshot's source data: rows, months, first and last hour, and zones."""
        entries = map(self.pointer.note, self.pointer.newest_first())
        return next((entry["metadata"] for entry in entries if entry["tag"] == tag), {})

    def load(self, tag: str | None = None) -> Snapshot:
        """Load the snapshot with the given tag, defaulting to the current one."""
        tag = self.current_tag() if tag is None else tag
        snapshot = Snapshot(
            tag,
            self.profiles.read([tag]),
            self.zones.read([tag]),
            self.categories.read([tag]),
        )
        if not snapshot.features:
            raise NotStoredError(
                f"reference snapshot {tag} is not stored at {self.folder.path}"
            )
        if TARGET not in snapshot.features:
            raise DataError(
                f"reference snapshot {tag} has no profile of the target {TARGET}"
            )
        return snapshot
