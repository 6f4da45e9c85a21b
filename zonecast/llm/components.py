"""Connected components over the graph of duplicate pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from zonecast.llm.execution import stage
from zonecast.operators.lookup import (
    FEWEST_HOT_ROWS,
    HOT_KEY_ROWS,
    skew_join,
    estimate_hot_keys,
)
from zonecast.session import task_count


def _build_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    edges = df.select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("root"),
        moved.alias("moved"),
    )
    return stage(
        edges.filter("node != root")
        .groupBy("node", "root")
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted. In each iteration, a node takes its smallest neighbour as its parent,
    jumps to its grandparent, and moves its other edges to the parent. This halves path lengths
    and never increases the number of edges.
    """
    edges = _build_edges(pairs, *map(col, pairs.columns), lit(True))
    while True:
        n_edges, has_changed = edges.agg(count("*"), bool_or("moved")).first()
        if not has_changed:
            return edges.drop("moved")
        endpoints = edges.select(explode(array("node", "root")).alias("node"))
        hot_threshold = min(
            HOT_KEY_ROWS,
            max(FEWEST_HOT_ROWS, n_edges // task_count(edges.sparkSession)),
        )
        hot_keys = (
            estimate_hot_keys(endpoints, ["node"], hot_threshold)
            if n_edges >= hot_threshold
            else []
        )
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = skew_join(edges, parents, ["node"], hot=hot_keys)
        joined = skew_join(
            joined, parents.toDF("root", "above"), ["root"], "left", hot_keys
        )
        is_parent = col("root") == col("parent")
        src = when(is_parent, col("node")).otherwise(col("parent"))
        edges = _build_edges(
            joined,
            src,
            coalesce("above", "root"),
            ~is_parent | col("above").isNotNull(),
        )


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory from one block's edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
