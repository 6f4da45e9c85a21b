"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonecast.sources.schemas import TABLES

RELATIVE, ABSOLUTE = 1e-9, 1e-11


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type).removeprefix("large_")


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-list columns, with floating-point columns last so rounding errors do not affect the order."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: list lengths differ"
        _assert_same_column(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        values = (
            column.fill_null(math.nan).to_numpy() for column in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=RELATIVE, atol=ABSOLUTE, err_msg=name)
    else:
        mismatch = pc.not_equal(actual, expected.cast(actual.type))
        assert not pc.any(
            mismatch
        ).as_py(), (
            f"{name}: {actual.filter(mismatch)[:5]} != {expected.filter(mismatch)[:5]}"
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and rows match, ignoring row order."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )
