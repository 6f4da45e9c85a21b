"""Skew-aware joins to large lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from zonecast.session import (
    repartition_by_row_count,
    create_local_dataframe,
    exceeds_core_capacity,
    task_count,
)

# A key is hot with at least HOT_KEY_ROWS rows, or at least FEWEST_HOT_ROWS if it alone would fill an average task.
HOT_KEY_ROWS, FEWEST_HOT_ROWS = 50_000, 256
# A hot key must also hold this fraction of all rows, which caps the number of hot keys at 100,000.
HOT_KEY_SHARE = 1e-5
MAX_BROADCAST_ROWS = 500_000
_PROBED_ROWS_PER_HOT_KEY = 50

HotKeys = Sequence[tuple]


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], min_rows: float = HOT_KEY_ROWS
) -> HotKeys:
    """Return all hot keys, given per-key row counts in the ``count`` column."""
    total = F.sum("count")
    rows_per_task = greatest(
        total / task_count(counts.sparkSession), lit(FEWEST_HOT_ROWS)
    )
    threshold = counts.agg(
        greatest(least(rows_per_task, lit(min_rows)), total * HOT_KEY_SHARE)
    )
    return counts.filter(col("count") >= threshold.scalar()).select(*keys).collect()


def estimate_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> HotKeys:
    """Estimate hot keys by sampling the key columns. The estimate affects only partitioning, never the join result."""
    fraction = min(1.0, _PROBED_ROWS_PER_HOT_KEY / min_rows)
    return find_hot_keys(
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count(),
        keys,
        min_rows * fraction,
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Perform an inner or left join with hot-key salting. ``keys`` must be unique in ``lookup``.

    Adaptive query execution detects skew by compressed size, so it misses skew from duplicate rows. The
    ``hot`` keys, estimated by sampling if not provided, are therefore salted with the input partition
    ID, which is stable across task retries. The lookup table may also compress well enough to look
    small, so a hint requests a sort-merge join, which can spill to disk.
    If given, ``n_rows`` (the approximate row count of the larger side) sizes the partitions to avoid spilling.
    """
    spark, keys = rows.sparkSession, list(keys)
    hot = estimate_hot_keys(rows, keys) if hot is None else hot
    if hot:
        salts = create_local_dataframe(spark, hot, rows.select(*keys).schema.toDDL())
        salts = broadcast(salts.withColumn("_salt", lit(task_count(spark))))
        n_salts = coalesce("_salt", lit(1))
        rows = rows.join(salts, keys, "left").withColumn(
            "_salt", spark_partition_id() % n_salts
        )
        lookup = lookup.join(salts, keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        keys.append("_salt")
    if exceeds_core_capacity(spark, n_rows):
        rows = repartition_by_row_count(rows, n_rows, *keys)
        lookup = repartition_by_row_count(lookup, n_rows, *keys)
    return rows.join(lookup.hint("merge"), keys, how).drop("_salt")


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, n_lookup_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Left join a narrow lookup table, using a broadcast join up to ``MAX_BROADCAST_ROWS`` and a salted join above it."""
    if can_broadcast(n_lookup_rows):
        return rows.join(broadcast(lookup), list(keys), "left")
    return skew_join(rows, lookup, keys, "left")
