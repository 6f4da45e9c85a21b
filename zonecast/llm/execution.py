"""Spark execution helpers for corpus operators: staging results and running NumPy code on bounded-size slices."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.session import materialize, ship_package

SLICE_BYTES = 1 << 19
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.block.size": str(8 << 20),
}
_BLOOM_FILTER_WORDS = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]
Built = TypeVar("Built")

_worker_cache: dict[tuple, Any] = {}


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files.

    Losing an executor then affects only the current step, and a job needs enough local disk for its largest
    step rather than for all steps combined. Batches and row groups are kept small because rows are large.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name, None) for name in _STAGE_SETTINGS}
    try:
        for name, value in _STAGE_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def get_or_build_cached(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)``, cached in the Python worker across tasks.

    A cache miss evicts the previous entry to free its memory.
    """
    value = _worker_cache.get((factory, args))
    if value is None:
        _worker_cache.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        value = _worker_cache[factory, args] = factory(*args)
    return value


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``.

    Must be followed by an exact join to remove false positives. The broadcast bitmap has at most
    2^26 bits and saturates at tens of millions of keys, after which no rows are dropped.
    """
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(_BLOOM_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_idx == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "semi",
    )


def null_to_empty(name: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(col(name), lit("")).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text"))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema to Arrow. Requires a Spark session, so call it on the driver and pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``slice_bytes`` of text each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting them in slices sized by the ``text`` column."""
    return (
        row
        for batch in batches
        for row_slice in iter_slices(batch["text"])
        for row in batch[row_slice].to_pylist()
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices sized by ``text``. Each call may return any number of rows matching ``schema``."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, returning a struct column matching ``schema``."""
    ship_package(SparkSession.active())
    output_schema = arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(
                list(func(texts[span])), schema=output_schema
            ).to_struct_array()
            for span in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(output_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every expression that uses its result.
    return arrow_udf(process_texts, StructType.fromDDL(schema)).asNondeterministic()(
        text
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=output_schema)

    # Repartition explicitly, or Spark would reuse a partitioning on a subset of the keys, leaving many groups in one task.
    return df.repartition(*keys).groupBy(*keys).applyInArrow(process_group, schema)
