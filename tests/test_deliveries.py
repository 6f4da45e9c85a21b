"""Tests for ingesting monthly trip files with varying column names and types. Invalid values are synthetic."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import at, values
from zonecast.queries.ingestion import ingest_delivered_files

DEFAULT_VALUES = {
    "tpep_pickup_datetime": at(0),
    "pulocationid": 4,
    "passenger_count": 1,
    "trip_distance": 2.5,
}


def write_delivery_file(directory, filename: str, **columns) -> str:
    """Write the given columns to Parquet, adding defaults for missing ones (ignoring case and underscores)."""
    n_rows = len(next(iter(columns.values())))
    normalised_names = {column.lower().replace("_", "") for column in columns}
    default_columns = {
        column: [value] * n_rows
        for column, value in DEFAULT_VALUES.items()
        if column.replace("_", "") not in normalised_names
    }
    pq.write_table(
        pa.table({"Record_ID": range(n_rows), **columns, **default_columns}),
        directory / filename,
    )
    return str(directory / filename)


def test_ingests_all_rows_from_files_with_required_columns(spark, sample_dir):
    source_counts = [
        pq.read_metadata(f"{sample_dir}/delivery_2025_0{month}.parquet").num_rows
        for month in (1, 2, 3)
    ]
    ingested_counts = values(
        ingest_delivered_files(spark, sample_dir).groupBy("file_month").count(),
        "file_month",
        "count",
    )
    assert ingested_counts == list(
        zip(("2025-01", "2025-02", "2025-03"), source_counts, strict=True)
    )
