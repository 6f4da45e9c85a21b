"""Helpers for applying the same logic to many columns in a single pass.

Each column is unpivoted into a row identified by the column's position, its *slot*. Per-column metadata,
such as names or bin edges, is then looked up by slot in an array literal, which avoids a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, lit, posexplode, when

from zonecast.functions.numeric import array_literal


def melt(
    df: DataFrame, id_cols: Sequence[Column | str], value_cols: Sequence[Column | str]
) -> DataFrame:
    """Unpivot ``value_cols`` into rows, with the column position in ``slot`` and its value as a double in ``value``."""
    double_cols = (
        expr(f"double(`{col}`)") if isinstance(col, str) else col.cast("double")
        for col in value_cols
    )
    return df.select(
        *id_cols,
        posexplode(array(*double_cols).cast("array<double>")).alias("slot", "value"),
    )


def lookup_by_slot(values: Iterable, data_type: str) -> Column:
    """Return the element of ``values`` indexed by the row's ``slot``."""
    return get(array_literal(list(values), f"array<{data_type}>"), "slot")


def with_bucket_index(
    df: DataFrame, output_col: str, input_col: str, bin_edges: Column, max_edges: int
) -> DataFrame:
    """Add the bucket index as ``output_col``: the number of ascending ``bin_edges`` at or below ``input_col``.

    Uses a binary search unrolled into one projection per step. Unlike a higher-order array function, it
    supports whole-stage code generation, and the generated code does not depend on the edge values.
    """
    df = df.withColumn(output_col, lit(0))
    value = F.col(input_col)
    for power in reversed(range(max(max_edges, 1).bit_length())):
        step = 1 << power
        should_advance = get(bin_edges, expr(f"{output_col} + {step - 1}")) <= value
        df = df.withColumn(
            output_col, F.col(output_col) + when(should_advance, step).otherwise(0)
        )
    return df
