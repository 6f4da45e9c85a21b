"""City-wide hourly weather: parse archive responses, deduplicate readings and join them to demand."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    broadcast,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    min_by,
    posexplode,
    schema_of_variant,
    size,
    struct,
    when,
)

from zonecast.config import WEATHER_FEATURES
from zonecast.functions.numeric import any_of, finite_or_null
from zonecast.operators.trips import in_months

WEATHER_SOURCES = ("training", "production")

_ARRAY_FIELDS = ("time", *WEATHER_FEATURES)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MINUTE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"


def deduplicate_weather(
    raw_weather: DataFrame, sources: Sequence[str] = WEATHER_SOURCES
) -> DataFrame:
    """Keep one reading per timestamp, ranked by ``sources`` order and then read order. NaN becomes null."""
    precedence = struct(
        array_position(lit(list(sources)), col("source_file")), "line_id"
    )
    reading = struct(
        "source_file", *(finite_or_null(name).alias(name) for name in WEATHER_FEATURES)
    )
    return (
        raw_weather.filter(col("source_file").isin(*sources))
        .groupBy(col("obs_time").alias("hour_ts"))
        .agg(min_by(reading, precedence).alias("reading"))
        .select("hour_ts", "reading.*")
    )


def join_weather(
    df: DataFrame, weather: DataFrame, months: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the output of :func:`deduplicate_weather` to zone-hours within ``months``.

    The broadcast side has at most one row per whole hour of those months.
    """
    is_on_the_hour = expr("minute(hour_ts) = 0 AND extract(SECOND FROM hour_ts) = 0")
    readings = weather.filter(in_months("hour_ts", months) & is_on_the_hour).select(
        "hour_ts", *WEATHER_FEATURES
    )
    return df.join(broadcast(readings), "hour_ts", how).select(
        *df.columns, *WEATHER_FEATURES
    )


def _contains_non_numeric(array_col: str) -> Column:
    return exists(
        array_col,
        lambda value: ~schema_of_variant(value).rlike(r"^(VOID|BIGINT|DOUBLE|DECIMAL)"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each archive response into its four arrays and a rejection ``reason``, which is null if valid.

    Elements are kept as variants so that ``"1.5"`` is not mistaken for a number. Spark ignores content
    after the first JSON value, so the body is wrapped in an array with a random sentinel as the second
    element. The parser reaches the sentinel only if the body is exactly one complete value.
    """
    sentinel = uuid.uuid4().hex
    fields_ddl = ", ".join(f"{name}: variant" for name in _ARRAY_FIELDS)
    items = from_json(
        concat(lit("["), "body", lit(f',{{"seal":"{sentinel}"}}]')),
        f"array<struct<hourly: struct<{fields_ddl}>, seal: string>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed = payloads.select("payload_id", items.alias("items")).select(
        "payload_id",
        get("items", 1)["seal"].eqNullSafe(sentinel).alias("well_formed"),
        *(
            get("items", 0)["hourly"][name].try_cast("array<variant>").alias(name)
            for name in _ARRAY_FIELDS
        ),
    )
    reason = when(~col("well_formed"), "not_a_json_object")
    for name in _ARRAY_FIELDS:
        reason = reason.when(col(name).isNull(), f"missing_array: {name}")
    reason = reason.when(
        any_of(size(name) != size("time") for name in WEATHER_FEATURES),
        "unequal_lengths",
    )
    for name in WEATHER_FEATURES:
        reason = reason.when(_contains_non_numeric(name), f"not_a_number: {name}")
    return parsed.select("payload_id", *_ARRAY_FIELDS, reason.alias("reason"))


def explode_payloads(parsed: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per array position with a valid ``yyyy-MM-ddTHH:mm`` timestamp."""
    exploded = parsed.filter("reason IS NULL").select(
        "payload_id", posexplode(arrays_zip(*_ARRAY_FIELDS)).alias("pos", "item")
    )
    time_str = col("item.time").try_cast("string")
    return exploded.select(
        "payload_id",
        "pos",
        when(
            time_str.rlike(_MINUTE_TIMESTAMP_PATTERN),
            time_str.try_cast("timestamp_ntz"),
        ).alias("hour_ts"),
        *(
            col(f"item.{name}").try_cast("double").alias(name)
            for name in WEATHER_FEATURES
        ),
    ).filter("hour_ts IS NOT NULL")
