"""Spark session setup, shared scratch storage and execution helpers."""

from __future__ import annotations

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Narrow rows per task: fewer than the minimum do not justify a task; the maximum sorts or aggregates easily in memory.
MIN_DEALT_ROWS, MAX_DEALT_ROWS = 50_000, 1_000_000
# A task that writes to more output partitions than this falls back to sorting its remaining rows by partition.
MAX_OPEN_FILES = 32

_applications_with_package: set[str] = set()


def build_session(
    app_name: str = "zonecast", local_cores: int | None = None, **settings: str
) -> SparkSession:
    """Get or create a session on the cluster the job was submitted to, or in local mode with ``local_cores`` cores."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.files.openCostInBytes", "256k")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.config(map=settings).getOrCreate()


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        local_temp_dir = Folder(spark, tempfile.gettempdir())
        sc.setCheckpointDir(
            configured_dir
            or local_temp_dir.temporary_child(f"zonecast-{uuid.uuid4().hex}").path
        )
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a subdirectory of the shared checkpoint directory that is deleted when the application exits."""
    return Folder(spark, _get_shared_folder(spark)).temporary_child(
        f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a large DataFrame's lineage via Parquet, so later scans get column pruning and predicate pushdown."""
    path = create_scratch_folder(rows.sparkSession, "stage").child("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating lineage but preserving partitioning and ordering."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_partitioned(
    rows: DataFrame, columns: str | list[str], path: str, mode: str = "error"
) -> None:
    """Write Parquet partitioned by ``columns`` using concurrent writers. Assumes few output partitions per task.

    By default each task sorts its input first, which takes many times its compressed size. Concurrent
    writers avoid the sort and are enabled in an isolated session because other threads may be writing.
    """
    spark = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    writer_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if writer_session.conf.isModifiable(name):
            writer_session.conf.set(name, value)
    writer_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view)
    try:
        view_df = writer_session.table(
            f"{writer_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        view_df.write.mode(mode).partitionBy(columns).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by non-skewed ``keys``, using the estimated ``n_rows`` to bound the rows per partition.

    Spark sizes partitions by compressed bytes, which can put many millions of narrow, compressible rows in one task.
    """
    parallelism = min(
        math.ceil(n_rows / MIN_DEALT_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(
        max(math.ceil(n_rows / MAX_DEALT_ROWS), parallelism, 1), *keys
    )


def exceeds_core_capacity(spark: SparkSession, n_rows: int) -> bool:
    """Return whether one task per core would exceed the per-task row limit of :func:`repartition_by_row_count`."""
    return n_rows > spark.sparkContext.defaultParallelism * MAX_DEALT_ROWS


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it on executors where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "code")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(folder.child(zip_name).path)
    _applications_with_package.add(sc.applicationId)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with a small input, which AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        spark.sparkContext.defaultParallelism,
    )


def bounded_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return :func:`task_count`, increased as needed to sort ``n_rows`` narrow rows in memory."""
    return max(task_count(spark), math.ceil(n_rows / MAX_DEALT_ROWS))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metadata as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def submit(pool: Executor, spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Submit a Spark action to a thread pool, inheriting the caller's job group and scheduling properties."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]
