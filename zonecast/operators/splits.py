"""Time-based splits, so that a model is evaluated on data that follows its training data."""

from __future__ import annotations

import logging
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from zonecast.config import DEFAULTS, RetrainConfig, SplitConfig
from zonecast.functions.clock import (
    HOUR,
    Period,
    timestamp_literal,
    timestamp_parameter,
)
from zonecast.operators.ordering import with_range_blocks, sum_before

log = logging.getLogger(__name__)

TRAIN = "train"
VALIDATION = "validation"
UNUSED = "unused"
HOLDOUT = "holdout"


def time_split(df: DataFrame, config: SplitConfig = DEFAULTS.split) -> DataFrame:
    """Add a ``split`` column based on the configured dates.

    Falls back to a chronological split by row fraction if the validation set would be too small.
    Only hourly row counts are collected to the driver, so their size is bounded by the time range.
    """
    hourly_counts = sorted(df.groupBy("hour_ts").count().collect())
    total = sum(n for _, n in hourly_counts)
    n_train = sum(n for hour, n in hourly_counts if hour <= config.train_end)
    post_train_counts = [
        (hour, n) for hour, n in hourly_counts if hour > config.train_end
    ]
    n_validation = sum(
        n
        for hour, n in post_train_counts
        if config.validation_start <= hour <= config.validation_end
    )
    hour_ts = col("hour_ts")
    if n_validation >= Fraction(str(config.min_validation_share)) * total:
        split = (
            when(hour_ts <= timestamp_literal(config.train_end), TRAIN)
            .when(
                hour_ts.between(
                    timestamp_literal(config.validation_start),
                    timestamp_literal(config.validation_end),
                ),
                VALIDATION,
            )
            .otherwise(UNUSED)
        )
    else:
        log.warning(
            "validation dates hold only %d of %d rows; falling back to time order",
            n_validation,
            total,
        )
        is_train, n_train = _first_n_rows_predicate(
            df, hourly_counts, int(Fraction(str(config.fallback_train_share)) * total)
        )
        split = when(is_train, TRAIN).otherwise(VALIDATION)
        n_validation = total - n_train
    log.info("split into %d training and %d validation rows", n_train, n_validation)
    return df.withColumn("split", split)


def _first_n_rows_predicate(
    df: DataFrame, hourly_counts: list[tuple[datetime, int]], limit: int
) -> tuple[Column, int]:
    """Return a predicate for the first ``limit`` rows by hour and zone, and the number of rows it matches.

    The hourly counts locate the cutoff hour, so only that hour's zones are ranked. Duplicate rows of
    a zone-hour that straddles the cutoff all go to the later split.
    """
    n_selected = 0
    for hour, n in hourly_counts:
        if n_selected + n > limit:
            is_cutoff_hour = col("hour_ts") == timestamp_literal(hour)
            zone_counts = with_range_blocks(
                df.filter(is_cutoff_hour).groupBy("hour_ts", "zone_id").count(),
                "zone_id",
            )
            ranked = sum_before(
                zone_counts, ["hour_ts"], ["zone_id"], col("count"), "before"
            )
            excluded_zones = ranked.filter(
                col("before") + col("count") > limit - n_selected
            )
            cutoff_zone, n_preceding = excluded_zones.agg(
                F.min("zone_id"), F.min("before")
            ).first()
            return (col("hour_ts") < timestamp_literal(hour)) | (
                is_cutoff_hour & (col("zone_id") < cutoff_zone)
            ), n_selected + n_preceding
        n_selected += n
    return lit(True), n_selected


def holdout_split(
    pairs: DataFrame, as_of: datetime, config: RetrainConfig = DEFAULTS.retrain
) -> DataFrame:
    """Return the pairs in the lookback period ending at ``as_of``, marking its final hours as the holdout."""
    lookback = Period.trailing(as_of, config.lookback_hours)
    hour_ts = col("hour_ts")
    bounds = lookback.start, as_of - config.holdout_hours * HOUR, lookback.end
    start, train_end, end = (timestamp_parameter(bound, "hour_ts") for bound in bounds)
    recent_pairs = pairs.filter((hour_ts >= start) & (hour_ts < end))
    return recent_pairs.withColumn(
        "split", when(hour_ts <= train_end, TRAIN).otherwise(HOLDOUT)
    )
