"""Tests for running aggregates and batching when a key spans multiple partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import make_df, values
from zonecast.operators.ordering import (
    BLOCK,
    split_into_batches,
    max_before,
    with_range_blocks,
    sum_before,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key int, position int, amount int"
ROWS = [
    (max(position - 280, 0), position, position * 7919 % 101 - 50)
    for position in range(300)
]


def make_shuffled_df():
    return make_df(SCHEMA, random.Random(2).sample(ROWS, len(ROWS)))


@pytest.mark.parametrize(
    ("scan", "combine"),
    [(sum_before, sum), (max_before, lambda amounts: max(amounts, default=None))],
)
def test_prefix_scan_includes_all_preceding_rows_when_hot_key_is_split(scan, combine):
    blocks_df = with_range_blocks(make_shuffled_df(), "key", "position")
    assert len(set(values(blocks_df.filter("key = 0"), BLOCK))) > 1
    assert values(
        scan(blocks_df, ["key"], ["position"], col("amount"), "before"),
        "position",
        "before",
    ) == [
        (
            position,
            combine(amount for row_key, _, amount in ROWS[:position] if row_key == key),
        )
        for key, position, _ in ROWS
    ]


def test_global_running_total_spans_all_partitions():
    totals_df = sum_before(
        with_range_blocks(make_shuffled_df(), "position"),
        [],
        ["position"],
        lit(1),
        "before",
    )
    assert values(totals_df, "position", "before") == [
        (position, position) for position in range(300)
    ]


def test_batches_are_ordered_keep_ties_together_and_preserve_all_rows():
    positions = [None, *[5] * 40, *range(10, 70)]
    df = make_df("position int", [(position,) for position in positions])
    batches = [
        values(batch_df, "position")
        for batch_df in split_into_batches(df, col("position"), 3)
    ]
    assert all(batches)
    assert [position for batch in batches for position in batch] == positions
    assert batches[0].count(5) == 40
