"""Order-dependent operations that avoid shuffling all rows for a key into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from zonecast.session import checkpoint, task_count

BLOCK = "_block"


def latest_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``order`` columns.

    Spark plans the rank filter as a partial limit before the shuffle, so each task emits at most
    one row per key regardless of how many versions it reads.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order))
    return (
        rows.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_range_blocks(
    rows: DataFrame, *order: Column | str, n_blocks: int = 0
) -> DataFrame:
    """Sort the rows into range partitions of similar size and add the partition ID as ``_block``.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent for all consumers.
    Use ``n_blocks`` to request more blocks than the session default.
    """
    if n_blocks > task_count(rows.sparkSession):
        ordered = rows.repartitionByRange(n_blocks, *order).sortWithinPartitions(*order)
    else:
        ordered = rows.orderBy(*order)
    return checkpoint(ordered.withColumn(BLOCK, spark_partition_id()))


def _with_prefix_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        rows.groupBy(*keys, BLOCK)
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_blocks))
    )
    preceding_in_block = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(block_prefixes, [*keys, BLOCK], "left")
        .withColumn(
            name, combine(col("_carried"), aggregate(value).over(preceding_in_block))
        )
        .drop("_carried")
    )


def sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` over each key's preceding rows, or 0 if there are none.

    ``rows`` must have a ``_block`` column that is non-decreasing along ``order``. Blocks are scanned independently
    and exchange only one total each, so a hot key is spread across many tasks.
    """
    return _with_prefix_aggregate(
        rows,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running maximum over preceding rows, or null if there are none. See :func:`sum_before`."""
    return _with_prefix_aggregate(rows, keys, order, value, name, F.max, greatest)


def batch_number(rows: DataFrame, sort_key: Column, n_batches: int) -> Column:
    """Return a zero-based index that splits the rows into ``n_batches`` similarly sized batches by an integer sort key.

    Rows with equal sort keys stay in the same batch, and rows with a null sort key go to the first batch.
    """
    quantiles = [index / n_batches for index in range(1, n_batches)]
    boundaries = (
        rows.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        (when(sort_key > boundary, 1).otherwise(0) for boundary in boundaries or ()),
        lit(0),
    )


def split_into_batches(
    rows: DataFrame, sort_key: Column, n_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per :func:`batch_number`, in batch order."""
    batch_index = batch_number(rows, sort_key, n_batches)
    return [rows.filter(batch_index == index) for index in range(n_batches)]
