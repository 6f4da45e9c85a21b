"""Readers, schema validation and fingerprints for the input tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
)

from zonecast.errors import SchemaError
from zonecast.session import create_local_dataframe
from zonecast.sources.files import Folder
from zonecast.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing.

    Intended for history tables, which do not exist until their first write.
    """
    if Folder(spark, f"{data_dir}/{name}.parquet").exists():
        return read_table(spark, data_dir, name)
    return create_local_dataframe(spark, [], TABLES[name])


def read_as_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def validate_required_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``SchemaError`` listing any missing columns. Matching is case-insensitive, as in Spark."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in actual_cols]
    if missing_cols:
        raise SchemaError(
            f"required columns are missing from {source_name}: {', '.join(missing_cols)}"
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, FractionalType):
        return isinstance(actual, NumericType)
    return actual == expected


def conform_to_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``. Raise ``SchemaError`` listing missing or incompatible columns."""
    expected = StructType.fromDDL(schema)
    validate_required_columns(df, expected.names, source_name)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaError(
            f"columns of {source_name} have the wrong type: {'; '.join(mismatches)}"
        )
    return df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in expected]
    )


def compute_fingerprint(*parts: object) -> str:
    """Return a short hash of the given parameters or other fingerprints."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_files_fingerprint(df: DataFrame) -> str:
    """Return a hash that changes whenever an input file of ``df`` is added, removed or rewritten."""
    if not (paths := [unquote(path) for path in df.inputFiles()]):
        return compute_fingerprint()
    files = df.sparkSession.read.format("binaryFile").load(paths)
    return compute_fingerprint(
        *files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )
