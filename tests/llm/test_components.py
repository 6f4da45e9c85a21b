"""Test connected components against a union-find reference implementation."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np

from tests.llm.corpus import reference_connected_components
from tests.rows import make_df
from zonecast.llm.components import connected_components, local_roots


def test_handles_chains_stars_self_loops_and_duplicate_edges():
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-20, 40), 60)),
        *((900, node) for node in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df("a long, b long", edges)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_high_degree_node_with_large_id(spark):
    components_df = connected_components(
        spark.range(120_000).selectExpr("id", "1000000L AS hub")
    )
    assert components_df.groupBy("root").count().collect() == [(0, 120_000)]


def test_local_roots_match_union_find():
    src, dst = np.random.default_rng(2).integers(0, 300, (2, 250))
    assert local_roots(300, src, dst).tolist() == list(
        reference_connected_components(range(300), zip(src, dst)).values()
    )
