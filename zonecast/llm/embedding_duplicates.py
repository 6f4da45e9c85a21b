"""Detect near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity within each cell."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    mode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from zonecast.functions.numeric import is_finite
from zonecast.llm.components import connected_components, local_roots
from zonecast.llm.execution import Columns, map_groups, stage
from zonecast.llm.tiles import replicate_to_tiles
from zonecast.llm.words import run_ids_from_lengths, concat_ranges
from zonecast.operators.lookup import find_hot_keys, skew_join
from zonecast.session import ship_package

_FINGERPRINT_COLUMNS = ["high_print", "low_print"]
_TILE_KEYS = ["cell", "width", "low", "high"]
_SCORES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class IvfIndexConfig:
    """Settings for the inverted file (IVF) index.

    Each vector is assigned to its ``probes`` nearest cells, so neighbours across a cell boundary are rarely
    missed. Centroids are fitted on a sample of up to roughly ``sample_values`` vector components. The cell count
    grows with the square root of the row count, up to ``max_cells``, to balance assignment and comparison costs.
    """

    probes: int = 8
    max_cells: int = 32_768
    sample_values: int = 1 << 23
    iterations: int = 5
    block_rows: int = 1024


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` and L2-normalize them in double precision."""
    lengths = np.asarray(pc.list_value_length(vectors))
    col_indices = concat_ranges(0, lengths)
    in_bounds = col_indices < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[run_ids_from_lengths(lengths)[in_bounds], col_indices[in_bounds]] = (
        np.asarray(pc.list_flatten(vectors))[in_bounds]
    )
    # Scaling by a power of two is exact and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _nearest_cells(matrix: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(centroids))
    chunks = np.array_split(
        matrix.astype(np.float32), len(matrix) * len(centroids) // _SCORES_PER_STEP + 1
    )
    nearest = [
        np.argpartition(chunk @ centroids.T, -k, axis=1)[:, -k:].astype(np.int32)
        for chunk in chunks
    ]
    return np.concatenate(nearest)


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near-duplicates of earlier centroids, which would split a dense cluster across many cells."""
    chunks = np.array_split(centroids, len(centroids) ** 2 // _SCORES_PER_STEP + 1)
    duplicate_masks = (
        chunk @ centroids.T >= min(min_cosine, 0.999) for chunk in chunks
    )
    return centroids[
        np.concatenate([mask.argmax(axis=1) for mask in duplicate_masks])
        == np.arange(len(centroids))
    ]


def fit_centroids(
    vectors: DataFrame, min_cosine: float, index: IvfIndexConfig
) -> np.ndarray:
    """Fit spherical k-means on a hash-based sample that is independent of partitioning."""
    n_rows, dim = vectors.agg(
        count("*"), mode(size("embedding"), deterministic=True)
    ).first()
    if not n_rows:
        return np.ones((1, 1), np.float32)
    hash_bucket = pmod(xxhash64("embedding"), lit(n_rows))
    sample = vectors.filter(hash_bucket < max(index.sample_values // dim, 100))
    sample = sample.select(
        "vec_id",
        F.slice("embedding", 1, dim).alias("embedding"),
        hash_bucket.alias("ticket"),
    )
    sample = sample.toArrow().sort_by(
        [("ticket", "ascending"), ("vec_id", "ascending")]
    )
    matrix = np.concatenate(
        [
            _normalize_vectors(batch["embedding"], dim).astype(np.float32)
            for batch in sample.to_batches(4096)
        ]
    )
    centroids = matrix[
        : min(index.max_cells, math.ceil(index.probes * math.sqrt(n_rows) / 4))
    ].copy()
    for _ in range(index.iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(matrix, centroids, 1)[:, 0], matrix)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        centroids = _deduplicate_centroids(centroids, min_cosine)
    return centroids


def _assign_cells(
    vectors: DataFrame, min_cosine: float, index: IvfIndexConfig
) -> DataFrame:
    """Add each vector's nearest ``cells`` and its ``ball``.

    ``ball`` is the cell whose centroid is within half the threshold angle, or null if there is none.
    By the triangle inequality, all vectors in a ball are near-duplicates of each other.
    """
    ship_package(vectors.sparkSession)
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        fit_centroids(vectors, min_cosine, index)
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = centroids_bc.value
        dim = centroids_bc.value.shape[1]
        norms = np.linalg.norm(centroids.astype(float), axis=1)
        for batch in batches:
            matrix = _normalize_vectors(batch["embedding"], dim)
            cells = _nearest_cells(matrix, centroids, index.probes)
            cosines = np.column_stack(
                [
                    (matrix * centroids[cell]).sum(axis=1) / norms[cell]
                    for cell in cells.T
                ]
            )
            has_same_dim = batch["embedding"].value_lengths().to_numpy() == dim
            is_in_ball = has_same_dim & (cosines.max(axis=1) >= half_angle_cosine)
            ball = pa.array(
                cells[np.arange(len(cells)), cosines.argmax(axis=1)], mask=~is_in_ball
            )
            yield batch.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int32()))
            ).append_column("ball", ball)

    return stage(
        vectors.mapInArrow(
            assign, f"{vectors.schema.toDDL()}, cells array<int>, ball int"
        )
    )


def _ball_links(assigned: DataFrame) -> DataFrame:
    """Summarize links within balls in the output format of :func:`_compare_tile`.

    Broadcasts at most ``max_cells`` rows.
    """
    ball_stats = assigned.groupBy("ball").agg(
        F.sum("count").alias("total"), F.min("vec_id").alias("root")
    )
    return assigned.join(broadcast(ball_stats), "ball").selectExpr(
        "vec_id", "total - count AS n", "root"
    )


def _build_tiles(assigned: DataFrame, index: IvfIndexConfig) -> DataFrame:
    """Split each cell into tiles, skipping comparisons within its largest ball. Broadcasts one row per cell."""
    members = assigned.withColumn("width", size("embedding")).withColumn(
        "cell", explode("cells")
    )
    ball_size = when(col("ball").isNotNull(), col("count")).otherwise(0)
    block_counts = (
        members.groupBy("cell", "ball")
        .count()
        .groupBy("cell")
        .agg(
            F.max(struct(ball_size, "ball"))["ball"].alias("largest"),
            ceil((F.sum("count") - F.max(ball_size)) / index.block_rows).alias("outer"),
            ceil(F.max(ball_size) / index.block_rows).alias("inner"),
        )
    )
    is_outside_largest_ball = coalesce(col("ball") != col("largest"), lit(True))
    return replicate_to_tiles(
        members.join(broadcast(block_counts), "cell"), "vec_id", is_outside_largest_ball
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> Columns:
    """Return the id, link count and local component root of each vector with a link in this tile."""
    cell, dim, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    tile = tile.sort_by("vec_id")
    ids, counts, blocks, balls = (
        tile[name].to_numpy() for name in ("vec_id", "count", "block", "ball")
    )
    matrix = _normalize_vectors(tile["embedding"], dim)
    left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    # A null ball becomes NaN, which compares unequal to everything, including itself.
    is_link = (matrix[left] @ matrix[right].T >= min_cosine) & (
        balls[left, None] != balls[right]
    )
    if low == high:
        is_link = np.triu(is_link, 1)
    left_has_link = is_link.any(axis=1)
    right_has_link = is_link.any(axis=0)
    is_link, left, right = (
        is_link[np.ix_(left_has_link, right_has_link)],
        left[left_has_link],
        right[right_has_link],
    )

    # Count each pair only in its lowest shared cell to avoid double counting.
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(ids), -1)
    for shared_cell in np.intersect1d(cells[left], cells[right]):
        if shared_cell < cell:
            is_link &= ~np.outer(
                (cells[left] == shared_cell).any(axis=1),
                (cells[right] == shared_cell).any(axis=1),
            )

    src, dst = (
        side[indices] for side, indices in zip((left, right), np.nonzero(is_link))
    )
    n_links = np.bincount(src, counts[dst], len(ids)) + np.bincount(
        dst, counts[src], len(ids)
    )
    linked = np.flatnonzero(n_links)
    return (
        ids[linked],
        n_links[linked].astype(np.int64),
        ids[local_roots(len(ids), src, dst)[linked]],
    )


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    index: IvfIndexConfig = IvfIndexConfig(),
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the row's connected component. Linked vectors have a cosine
    similarity of at least ``min_cosine`` in double precision; a pair is missed only if it shares no cell.

    Identical vectors are deduplicated before comparison, and dense clusters are counted without pairwise
    comparisons. Large cells are split into blocks, with block pairs distributed across tasks. Each task
    emits counts and a spanning forest instead of all pairs.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows with a null ``vec_id`` are dropped, and repeated
    rows count as ordinary duplicates. Other columns are ignored. Empty input produces an empty result.
    """
    is_all_finite = forall(
        "embedding", lambda value: coalesce(is_finite(value), lit(False))
    )
    is_valid = coalesce(
        is_all_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid = vectors.filter(is_valid).withColumns(
        {name: xxhash64(lit(name), "embedding") for name in _FINGERPRINT_COLUMNS}
    )
    agg_exprs = (
        F.min("vec_id").alias("vec_id"),
        count("*").alias("count"),
        first("embedding").alias("embedding"),
    )
    deduplicated = stage(valid.groupBy(_FINGERPRINT_COLUMNS).agg(*agg_exprs))

    assigned = _assign_cells(
        deduplicated.drop(*_FINGERPRINT_COLUMNS), min_cosine, index
    )
    compare = partial(_compare_tile, min_cosine=min_cosine)
    tile_links = map_groups(
        _build_tiles(assigned, index),
        _TILE_KEYS,
        compare,
        "vec_id long, n long, root long",
    )
    links = stage(tile_links.unionByName(_ball_links(assigned)))
    components = connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "root"
    )
    component_lookup = (
        deduplicated.join(
            links.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left"
        )
        .join(components, "vec_id", "left")
        .selectExpr(
            *_FINGERPRINT_COLUMNS,
            "zeroifnull(n) + count - 1 AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
    )
    joined = skew_join(
        valid,
        component_lookup,
        _FINGERPRINT_COLUMNS,
        hot=find_hot_keys(deduplicated, _FINGERPRINT_COLUMNS),
    )
    invalid = vectors.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        joined.select(invalid.columns)
        .unionByName(invalid)
        .withColumn("kept", col("vec_id") == col("component_id"))
    )
