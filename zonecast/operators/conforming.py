"""Conform a source table's column names and types to a target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    convert_timezone,
    lit,
    regexp_extract,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from zonecast.errors import SchemaError

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_NUMBER = r"\A-?\d+(\.\d+)?\z"
_WHOLE_NUMBER = r"\A(-?\d+)(\.0+)?\z"


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "")


def _null_if_malformed(text: Column, to_type: DataType) -> Column:
    if isinstance(to_type, IntegralType):
        return regexp_extract(text, _WHOLE_NUMBER, 1)
    return when(
        text.rlike(
            _TIMESTAMP_PATTERN if isinstance(to_type, TimestampNTZType) else _NUMBER
        ),
        text,
    )


def safe_cast(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast to a number or a timezone-naive timestamp. Return null if the cast is ambiguous or would round or shift the value."""
    if isinstance(from_type, StringType):
        value = _null_if_malformed(trim(value), to_type)
    elif isinstance(from_type, TimestampType) and isinstance(to_type, TimestampNTZType):
        value = convert_timezone(None, lit("UTC"), value)
    elif isinstance(from_type, FractionalType) and isinstance(to_type, IntegralType):
        value = when((value % 1 == 0) & (value.cast("double") < 2.0**63), value)
    elif from_type != to_type and not (
        isinstance(from_type, NumericType) and isinstance(to_type, NumericType)
    ):
        value = lit(None)
    return value.try_cast(to_type)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``, listing those whose non-null value failed to cast in ``unread``.

    Columns are matched ignoring case and underscores. Raises ``SchemaError`` listing any missing or ambiguous columns.
    """
    target = StructType.fromDDL(schema)
    source = df.schema
    source_keys = list(map(_normalize_column_name, source.names))
    indices = {
        name: [
            i
            for i, key in enumerate(source_keys)
            if key == _normalize_column_name(name)
        ]
        for name in target.names
    }
    if errors := [
        f"{name} is {'ambiguous' if matches else 'missing'}"
        for name, matches in indices.items()
        if len(matches) != 1
    ]:
        raise SchemaError(", ".join(errors))
    columns, cast_failures = [], []
    for field in target:
        (i,) = indices[field.name]
        value = safe_cast(col(f"column_{i}"), source[i].dataType, field.dataType)
        columns.append(value.alias(field.name))
        cast_failures.append(
            when(col(f"column_{i}").isNotNull() & value.isNull(), field.name)
        )
    renamed = df.toDF(*(f"column_{i}" for i in range(len(source))))
    return renamed.select(
        *columns, array_compact(array(*cast_failures)).alias("unread")
    )
