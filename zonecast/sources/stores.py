"""Tables with atomic writes, backed by a commit log.

Spark writes each change to its own folder, and a small JSON metadata file (the ``note``) then commits it.
Readers only see committed folders, so an interrupted write is invisible and can simply be retried.
A commit may have a *batch* ID; a batch that is already committed is skipped, which makes jobs and
streams idempotent. Files are never overwritten or deleted. Each table assumes a single writer.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property
from itertools import takewhile
from typing import Any, Literal
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, try_element_at
from pyspark.sql.types import StructType

from zonecast.errors import NotStoredError
from zonecast.functions.clock import Period, hour_number, timestamp_literal, time_of
from zonecast.functions.numeric import array_literal, is_in_set
from zonecast.session import (
    create_local_dataframe,
    create_scratch_folder,
    write_partitioned,
)
from zonecast.sources.files import Folder

ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


@dataclass(frozen=True)
class Commit:
    """A commit log entry: its sequence number, batch ID, data folder and metadata."""

    number: int
    batch: str
    folder_name: str
    note: dict[str, Any] = field(default_factory=dict, compare=False)

    @property
    def file_name(self) -> str:
        """The metadata file name. It includes the batch ID, so a directory listing shows the committed batches."""
        return f"{self.folder_name}.{quote(self.batch, safe='')}.json"


class CommitLog:
    """The commit history of one table.

    Metadata files are sharded into folders of a thousand, and each batch ID has a marker pointing to its commit.
    The cost of looking up the latest commit or a batch therefore does not grow with the number of micro-batches.
    """

    NOTES_PER_SHELF = 1000

    def __init__(self, folder: Folder):
        self.folder = folder
        self._notes = folder.child("_commits")

    def _shelf(self, commit: Commit) -> Folder:
        return self._notes.child(f"{commit.number // self.NOTES_PER_SHELF:08d}")

    def _attempts(self, batch: str) -> Folder:
        return self.folder.child(
            f"_batches/{hashlib.sha256(batch.encode()).hexdigest()}"
        )

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, listing shards lazily."""
        for shard in reversed(self._notes.names()):
            for name in reversed(self._notes.child(shard).names()):
                if match := re.fullmatch(r"((\d+)-\w+)\.(.*)\.json", name):
                    yield Commit(int(match[2]), unquote(match[3]), match[1])

    def commits(self, since: int = 1) -> list[Commit]:
        """Return the commits numbered ``since`` or higher, oldest first."""
        return list(
            takewhile(lambda commit: commit.number >= since, self.newest_first())
        )[::-1]

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def has(self, batch: str) -> bool:
        """Return whether the batch has ever been committed."""
        markers = self._attempts(batch).names() if batch else []
        attempts = (
            Commit(int(marker.partition("-")[0]), batch, marker) for marker in markers
        )
        return any(
            self._shelf(commit).child(commit.file_name).exists() for commit in attempts
        )

    def is_current(self, batch: str) -> bool:
        """Return whether the latest commit has the given batch ID."""
        latest = self.latest()
        return latest is not None and latest.batch == batch

    def note(self, commit: Commit) -> dict[str, Any]:
        """Read a commit's metadata."""
        return json.loads(self._shelf(commit).read_text(commit.file_name))

    def data(self, commit: Commit) -> Folder:
        """Return a commit's data folder."""
        return self.folder.child(commit.folder_name)

    def folders(self) -> list[str]:
        """Return the paths of all data folders, including uncommitted ones."""
        return [
            self.folder.child(name).path
            for name in self.folder.names()
            if re.fullmatch(r"\d+-\w+", name)
        ]

    @contextmanager
    def publish(self, batch: str = "", **note: Any) -> Iterator[Commit]:
        """Reserve a data folder for the ``with`` block to write to, and commit it only if the block succeeds."""
        number = self.next_number()
        commit = Commit(number, batch, f"{number:08d}-{uuid.uuid4().hex[:12]}", note)
        yield commit
        if batch:
            self._attempts(batch).child(commit.folder_name).create()
        self._shelf(commit).write_text(
            commit.file_name, json.dumps(commit.note, default=str)
        )

    def record(self, batch: str = "", **note: Any) -> Commit:
        """Write a metadata-only commit."""
        with self.publish(batch, **note) as commit:
            return commit


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json",
    {"timestampNTZFormat": ISO_TIME, "ignoreNullFields": "false", "lineSep": "\n"},
    {"mode": "FAILFAST"},
)
CSV = FileFormat(
    "csv",
    {"header": "true", "timestampNTZFormat": ISO_TIME},
    {"mode": "FAILFAST", "enforceSchema": "false"},
)
# CSV for free text. Nulls are written as empty fields and empty strings as quoted ones; Spark only
# distinguishes them on read if nullValue is a sentinel that no field can equal.
TEXT_CSV = FileFormat(
    "csv",
    {
        **CSV.options,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    {**CSV.read_options, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)


class Table:
    """An unpartitioned table that supports appends and full overwrites."""

    def __init__(
        self,
        folder: Folder,
        schema: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = folder.spark
        self.history = CommitLog(folder)
        self.schema = schema
        self.format = file_format

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.history.latest() is not None

    def replace(self, df: DataFrame, batch: str = "") -> None:
        """Overwrite the table's contents with ``df``."""
        self._write(df, batch, since=self.history.next_number())

    def append(self, df: DataFrame, batch: str = "") -> None:
        """Append ``df``, unless the batch is already committed."""
        if not self.history.has(batch):
            latest = self.history.latest()
            self._write(
                df, batch, since=self.history.note(latest)["since"] if latest else 1
            )

    def _write(self, df: DataFrame, batch: str, since: int) -> None:
        with self.history.publish(
            batch, since=since, schema=df.schema.jsonValue()
        ) as commit:
            df.write.format(self.format.name).options(**self.format.options).save(
                self.history.data(commit).path
            )

    def paths(self) -> list[str]:
        """Return the data folder paths of the current table version."""
        if not self.exists():
            raise NotStoredError(f"nothing is stored at {self.history.folder.path}")
        since = self.history.note(self.history.latest())["since"]
        return [
            self.history.data(commit).path for commit in self.history.commits(since)
        ]

    def read(self) -> DataFrame:
        """Read the current table version. Raise ``NotStoredError`` if there are no commits."""
        paths = self.paths()
        schema = self.schema or StructType.fromJson(
            self.history.note(self.history.latest())["schema"]
        )
        reader = self.spark.read.format(self.format.name).options(
            **self.format.options, **self.format.read_options
        )
        return reader.schema(schema).load(paths)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if there are no commits. Requires a declared schema."""
        return (
            self.read()
            if self.exists()
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def superseded(self) -> list[str]:
        """Return replaced or uncommitted folders. They are safe to delete while no job is running."""
        return sorted(
            set(self.history.folders()) - set(self.paths() if self.exists() else ())
        )

    def compact(self) -> None:
        """Compact small appends into one folder. Their batch IDs remain in the commit log."""
        if self.exists() and len(self.paths()) > 1:
            self.replace(self.read())


def _folder_name(value: str) -> str:
    """Return ``value`` if it is a portable folder name, otherwise its hash."""
    return (
        value
        if re.fullmatch("[a-z0-9][a-z0-9_-]{0,39}", value)
        else hashlib.sha256(value.encode()).hexdigest()
    )


class PartitionedTable:
    """A Parquet table that supports partition-level overwrites.

    ``partition_col`` is a low-cardinality string column, such as a month or a snapshot tag. A commit
    reads and rewrites only the affected partitions. ``schema`` applies while the table is empty;
    afterwards the schema from the latest commit is used.
    """

    def __init__(self, folder: Folder, schema: str, partition_col: str):
        self.spark = folder.spark
        self.history = CommitLog(folder)
        self.schema = schema
        self.column = partition_col

    def _partition(self) -> Column:
        return col(self.column)

    def _current(self) -> dict[str, Any]:
        latest = self.history.latest()
        return self.history.note(latest) if latest else {"partitions": {}}

    def partitions(self) -> dict[str, str]:
        """Map each stored partition to the ID of the batch that wrote it."""
        return {
            value: entry["batch"]
            for value, entry in self._current()["partitions"].items()
        }

    def path(self, partition: str) -> str:
        """Return the path of a partition's current data folder."""
        return self._paths([partition])[0]

    def superseded(self) -> list[str]:
        """Return replaced or uncommitted folders. They are safe to delete while no job is running."""
        folders = (Folder(self.spark, path) for path in self.history.folders())
        written = {
            folder.child(name).path
            for folder in folders
            for name in folder.names()
            if name.startswith("part=")
        }
        return sorted(written - set(self._paths()))

    def _paths(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            self.history.folder.child(folder).path
            for value, entry in self._current()["partitions"].items()
            if partitions is None or value in partitions
            for folder in entry["folders"]
        ]

    def touched_by(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(
            row[0] for row in df.select(self._partition()).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        manifest = self._current()
        paths = self._paths(partitions)
        schema = (
            StructType.fromJson(manifest["schema"]).toNullable().toDDL()
            if "schema" in manifest
            else self.schema
        )
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: str = ""
    ) -> None:
        """Overwrite the given partitions with ``df``; any that have no rows in ``df`` become empty."""
        entries = {
            value: entry
            for value, entry in self._current()["partitions"].items()
            if value not in partitions
        }
        folder_names = {value: _folder_name(value) for value in partitions}
        part = try_element_at(
            array_literal(folder_names, "map<string, string>"), self._partition()
        )
        output_df = df.withColumn(
            "part",
            coalesce(part, raise_error("a row lies outside the listed partitions")),
        )
        with self.history.publish(
            batch, partitions=entries, schema=df.schema.jsonValue()
        ) as commit:
            folder = self.history.data(commit)
            output_df.write.partitionBy("part").parquet(folder.path)
            written = set(folder.names())
            for value in partitions:
                if (subfolder := f"part={folder_names[value]}") in written:
                    entries[value] = {
                        "folders": [f"{commit.folder_name}/{subfolder}"],
                        "batch": batch,
                    }

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str = "",
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing, df)``, unless the batch is already committed."""
        if self.history.has(batch):
            return
        affected_partitions = self.touched_by(df)
        self.replace_partitions(
            merge_fn(self.read(affected_partitions), df), affected_partitions, batch
        )


class TimePartitionedRows:
    """A DataFrame materialized for one job, range-partitioned at the boundaries of the periods it will read.

    Spark cannot push ``timestamp_ntz`` filters down to Parquet, so without partition pruning each period
    would need a full scan.
    """

    def __init__(self, df: DataFrame, time: str, periods: Iterable[Period]):
        self._time = time
        self._bounds = sorted(
            {bound for period in periods for bound in (period.start, period.end)}
        )
        bound_flags = (
            (col(time) >= timestamp_literal(bound)).cast("int")
            for bound in self._bounds
        )
        output_df = df.withColumn("span", sum(bound_flags, lit(0)))
        path = create_scratch_folder(df.sparkSession, "spans").child("rows").path
        write_partitioned(output_df, "span", path)
        self._rows = df.sparkSession.read.schema(output_df.schema).parquet(path)

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows in ``period``, scanning only the overlapping partitions."""
        first = bisect_right(self._bounds, period.start)
        last = bisect_left(self._bounds, period.end)
        return self._rows.filter(
            col("span").between(first, last) & period.holds(self._time)
        ).drop("span")


Grain = Literal["month", "day"]


class DatedTable(PartitionedTable):
    """A table partitioned by the month or day of a timestamp column. A non-empty table keeps its existing grain."""

    def __init__(self, folder: Folder, schema: str, time: str, grain: Grain = "month"):
        super().__init__(folder, schema, time)
        self._grain = grain

    @classmethod
    def scratch(cls, df: DataFrame, time: str, period: Period) -> DatedTable:
        """Write the rows in ``period`` to a temporary table in the shared checkpoint folder, for chunked reads."""
        table = cls(
            create_scratch_folder(df.sparkSession, "months"),
            df.schema.toNullable().toDDL(),
            time,
        )
        months = {table._partition_of(time_of(hour)) for hour in period.every(1).hours}
        table.replace_partitions(df.filter(period.holds(time)), months)
        return table

    @cached_property
    def _length(self) -> int:
        return max(
            map(len, self.partitions()),
            default=len("yyyy-MM-dd" if self._grain == "day" else "yyyy-MM"),
        )

    def _partition(self) -> Column:
        return col(self.column).cast("date").cast("string").substr(1, self._length)

    def _partition_of(self, time: datetime) -> str:
        return time.isoformat()[: self._length]

    def _overlapping(self, period: Period) -> list[str]:
        first = self._partition_of(period.start)
        last = self._partition_of(period.end - timedelta.resolution)
        return [value for value in self.partitions() if first <= value <= last]

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows in ``period``, scanning only the overlapping partitions."""
        return self.read(self._overlapping(period)).filter(period.holds(self.column))


class MergedTable(DatedTable):
    """A date-partitioned merge-on-read table. A batch appends only its own rows, so write cost scales with its size.

    ``merge_fn`` reduces rows to their current state. It must operate within an hour, and give the same result
    on all rows at once as on its own partial results. Readers apply it to partitions with multiple *runs*
    (data folders). Above ``MAX_RUNS``, the newest runs are compacted into one; an older, larger run is included
    only once the newer ones together reach its size, so each row is rewritten a logarithmic number of times.
    ``merge_runs_fn`` is an optional cheaper equivalent for stored runs, each of which is already merged.
    """

    MAX_RUNS = 16

    def __init__(
        self,
        folder: Folder,
        schema: str,
        time: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        grain: Grain = "month",
        merge_runs_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(folder, schema, time, grain)
        self._resolve = merge_fn
        self._resolve_runs = merge_runs_fn or merge_fn

    def _runs(self) -> dict[str, list[str]]:
        return {
            value: entry["folders"]
            for value, entry in self._current()["partitions"].items()
        }

    def _scan(self, runs: Iterable[str]) -> DataFrame:
        paths = [self.history.folder.child(run).path for run in runs]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        time_filter: Column | None = None,
    ) -> DataFrame:
        """Read the merged rows of the given partitions (all by default), optionally filtered on the time column."""
        partition_runs = [
            runs
            for value, runs in self._runs().items()
            if partitions is None or value in partitions
        ]
        predicate = lit(True) if time_filter is None else time_filter
        merged = self._scan(
            runs[0] for runs in partition_runs if len(runs) == 1
        ).filter(predicate)
        unmerged = [run for runs in partition_runs if len(runs) > 1 for run in runs]
        return (
            merged.unionByName(
                self._resolve_runs(self._scan(unmerged).filter(predicate))
            )
            if unmerged
            else merged
        )

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows in ``period``, scanning only the overlapping partitions."""
        return self.read(self._overlapping(period), period.holds(self.column))

    def read_hours(self, hour_numbers: Collection[int]) -> DataFrame:
        """Read the rows for the given hour numbers, scanning only the partitions that contain them."""
        partitions = {self._partition_of(time_of(hour)) for hour in hour_numbers}
        return self.read(partitions, is_in_set(hour_number(self.column), hour_numbers))

    def add(self, df: DataFrame, batch: str = "") -> None:
        """Append ``merge_fn(df)`` as a new run in each affected partition, unless the batch is already committed."""
        if not self.history.has(batch):
            self._publish_runs(self._resolve(df), set(), batch)
            self.compact(self.MAX_RUNS)

    def compact(self, max_runs: int = 1) -> None:
        """Compact each partition to at most ``max_runs`` runs."""
        runs_to_compact = set()
        for runs in self._runs().values():
            if len(runs) > max_runs:
                sizes = [self.history.folder.child(run).size() for run in runs]
                start = max_runs - 1
                while start and sizes[start - 1] <= sum(sizes[start:]):
                    start -= 1
                runs_to_compact.update(runs[start:])
        if runs_to_compact:
            self._publish_runs(
                self._resolve_runs(self._scan(runs_to_compact)), runs_to_compact, ""
            )

    def _publish_runs(
        self, merged_df: DataFrame, replaced_runs: set[str], batch: str
    ) -> None:
        entries = self._current()["partitions"]
        with self.history.publish(batch, partitions=entries) as commit:
            folder = self.history.data(commit)
            merged_df.withColumn("part", self._partition()).write.partitionBy(
                "part"
            ).parquet(folder.path)
            for subfolder in (
                name for name in folder.names() if name.startswith("part=")
            ):
                entry = entries.setdefault(
                    unquote(subfolder.removeprefix("part=")), {"folders": []}
                )
                retained_runs = [
                    run for run in entry["folders"] if run not in replaced_runs
                ]
                entry.update(
                    folders=[*retained_runs, f"{commit.folder_name}/{subfolder}"],
                    batch=batch,
                )
