"""Readers that convert raw upstream files into the jobs' input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from zonecast.config import DEFAULTS, WEATHER_FEATURES, ZONE
from zonecast.functions.clock import timestamp_literal
from zonecast.operators.trips import REQUIRED_TRIP_COLUMNS
from zonecast.sources.schemas import TRIP_RECORDS
from zonecast.sources.tables import validate_required_columns

# Required columns of the published zone lookup CSV.
_ZONE_HEADER = ("LocationID", "Borough", "Zone")
# Schema of a snapshot stored as a single JSON document, with profiles keyed by feature name.
_SNAPSHOT_JSON_SCHEMA = """
features map<string, struct<
    dtype: string, count: bigint, null_rate: double, mean: double, std: double, min: double, max: double,
    percentiles: map<string, double>, histogram: struct<bin_edges: array<double>, counts: array<bigint>>,
    category_frequencies: map<string, double>
>>"""


def read_trip_files(
    spark: SparkSession, path_template: str, months: Sequence[str]
) -> DataFrame:
    """Read ``trip_records`` from monthly Parquet files, substituting ``{month}`` in ``path_template``.

    Column types and name casing vary between months, so each file is validated and cast separately.
    """

    def read_month(month: str) -> DataFrame:
        path = path_template.format(month=month)
        trips_df = spark.read.parquet(path).withColumn("file_month", lit(month))
        validate_required_columns(trips_df, REQUIRED_TRIP_COLUMNS, path)
        file_cols = {name.lower() for name in trips_df.columns}
        return trips_df.select(
            [
                (col(field.name) if field.name in file_cols else lit(None))
                .try_cast(field.dataType)
                .alias(field.name)
                for field in StructType.fromDDL(TRIP_RECORDS)
            ]
        )

    return reduce(DataFrame.union, map(read_month, months))


def _read_csv(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    validate_required_columns(df, required_cols, path)
    return df


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``zone_lookup`` from the published CSV file."""
    zones_df = _read_csv(spark, path, _ZONE_HEADER)
    return zones_df.selectExpr(
        "bigint(LocationID) AS locationid", "Borough AS borough", "Zone AS zone_name"
    )


def read_weather_csv(
    spark: SparkSession, paths_by_source: Mapping[str, str]
) -> DataFrame:
    """Read ``weather_lines`` from one CSV per source, e.g. ``{"training": path}``, with ``line_id`` in read order."""
    source_dfs = (
        _read_csv(spark, path, ("time", *WEATHER_FEATURES)).select(
            lit(source).alias("source_file"),
            col("time").cast("timestamp_ntz").alias("obs_time"),
            *(col(name).cast("double") for name in WEATHER_FEATURES),
        )
        for source, path in paths_by_source.items()
    )
    return reduce(DataFrame.union, source_dfs).select(
        monotonically_increasing_id().alias("line_id"), "*"
    )


def read_snapshot_json(
    spark: SparkSession, path: str, tag: str, frozen_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Read ``reference_profiles`` and ``reference_zones`` from a JSON snapshot."""
    json_df = spark.read.schema(_SNAPSHOT_JSON_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    features_df = json_df.select(
        lit(tag).alias("snapshot_tag"), explode("features").alias("feature", "profile")
    )
    percentile_keys = (
        f"{100 * quantile:.0f}" for quantile in DEFAULTS.snapshot.percentiles
    )
    percentiles = array(*(col("profile.percentiles")[key] for key in percentile_keys))
    profiles_df = features_df.select(
        "snapshot_tag",
        "feature",
        timestamp_literal(frozen_at).alias("frozen_at"),
        "profile.dtype",
        "profile.null_rate",
        *(
            col(f"profile.{name}").alias(f"{name}_value")
            for name in ("mean", "std", "min", "max")
        ),
        when(col("profile.percentiles").isNotNull(), percentiles).alias("percentiles"),
        "profile.histogram.bin_edges",
        col("profile.histogram.counts").alias("bin_counts"),
    )
    zones_df = (
        features_df.filter(col("feature") == ZONE)
        .select(
            "snapshot_tag",
            "profile.count",
            explode("profile.category_frequencies").alias("zone", "share"),
        )
        .selectExpr(
            "snapshot_tag",
            "try_cast(zone AS bigint) AS zone_id",
            "bigint(round(share * count)) AS row_count",
        )
    )
    return profiles_df, zones_df.filter("zone_id IS NOT NULL")
