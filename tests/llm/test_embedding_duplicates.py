"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import (
    reference_connected_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.plans import count_shuffle_write_rows
from tests.rows import make_df, values
from zonecast.llm.embedding_duplicates import IvfIndexConfig, embedding_duplicate_groups
from zonecast.llm.queries import near_duplicate_embeddings


def make_embeddings_df(rows):
    return with_conflicting_columns(
        make_df("vec_id long, embedding array<double>", rows)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_groups_duplicates_dense_clusters_and_chains_across_blocks():
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(4, 32)))
    angles = np.arange(8)[:, None] * 0.3
    clusters = [
        centroids[0] + 0.06 * rng.normal(size=(150, 32)),
        centroids[1] + 0.01 * rng.normal(size=(200, 32)),
    ]
    chain = np.cos(angles) * centroids[2] + np.sin(angles) * centroids[3]
    duplicates = [*[clusters[0][:2]] * 40, 3 * chain[:1]]
    vectors = rng.permutation(
        np.vstack([*clusters, chain, rng.normal(size=(200, 32)), *duplicates])
    )
    groups_df = embedding_duplicate_groups(
        make_embeddings_df(enumerate(vectors.tolist())),
        index=IvfIndexConfig(block_rows=64),
    )
    assert sorted(groups_df.collect()) == brute_force_groups(vectors)


def test_large_near_duplicate_cluster_counts_all_edges_with_linear_shuffle(spark):
    rng, actual = np.random.default_rng(3), []
    vectors = np.vstack(
        [
            rng.normal(size=64) + 0.15 * rng.normal(size=(3000, 64)),
            rng.normal(size=(6000, 64)),
        ]
    )
    embeddings_df = make_embeddings_df(enumerate(vectors.tolist()))
    index = IvfIndexConfig(block_rows=512)
    n_shuffled = count_shuffle_write_rows(
        spark,
        lambda: actual.extend(
            embedding_duplicate_groups(embeddings_df, index=index).collect()
        ),
    )
    assert sorted(actual) == [
        (i, 2999, 0, i == 0) if i < 3000 else (i, 0, i, True) for i in range(9000)
    ]
    assert n_shuffled < 30 * len(vectors)


def test_matches_pairs_just_above_threshold_but_not_below():
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(4000, 64))
    orthogonal = l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosine = np.where(np.arange(4000) < 3000, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    vectors = np.vstack(
        [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal]
    )
    actual = values(
        embedding_duplicate_groups(make_embeddings_df(enumerate(vectors.tolist()))),
        "vec_id",
        "n_links",
    )
    n_links = np.array([n for _, n in actual[:4000]])
    assert (n_links.max(), n_links[3000:].sum()) == (1, 0)
    assert n_links[:3000].mean() > 0.99


def test_handles_edge_case_rows():
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [
        (23, [-1.0, -1.0]),
        (24, [1.0, 1.0, 0.0]),
        (25, [2.0, 2.0, 0.1]),
        (None, [1.0, 1.0]),
    ]
    assert values(
        embedding_duplicate_groups(make_embeddings_df(rows)),
        "vec_id",
        "n_links",
        "component_id",
    ) == [
        *((vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 20) for vec_id in (20, 20, 21, 22)),
        (23, 0, 23),
        (24, 1, 24),
        (25, 1, 24),
    ]


def test_empty_input_returns_no_rows():
    assert embedding_duplicate_groups(make_embeddings_df([])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_parquet_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_groups(np.array([row["embedding"] for row in rows]))
    assert sorted(near_duplicate_embeddings(spark, sample_dir).collect()) == expected
