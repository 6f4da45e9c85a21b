"""Tiling that splits pairwise comparisons within an arbitrarily large group into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def replicate_to_tiles(
    members: DataFrame, id_col: str, is_unmatched: Column
) -> DataFrame:
    """Assign each member a ``block`` and replicate it to every *tile* (block pair ``low``, ``high``) that uses it.

    A group's unmatched members are hashed into ``outer`` blocks and its matched members into ``inner`` more.
    Matched members are already known to belong together, so their blocks are not paired with each other.
    This keeps the work linear for a large group of duplicates.
    """
    n_outer = col("outer")
    n_inner = col("inner")
    id_hash = xxhash64(id_col)
    return (
        members.filter(n_outer > 0)
        .withColumn(
            "block",
            when(is_unmatched, pmod(id_hash, n_outer)).otherwise(
                n_outer + pmod(id_hash, n_inner)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(lit(0), n_outer - 1 + when(is_unmatched, n_inner).otherwise(0))
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("outer", "inner", "other")
    )
