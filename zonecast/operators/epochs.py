"""Champion model epochs: the range of hours during which each reference snapshot was active."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from zonecast.functions.clock import Period, hour_number


def get_active_profiles(
    profiles: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Return the profiles active during the period for each key, with their ``first_hour`` and ``last_hour``.

    A profile becomes active at the first hour strictly after its ``frozen_at``; ties go to the greatest tag.
    The result has at most one row per key and hour of the period.
    """
    first_hour = greatest(hour_number("frozen_at") + 1, lit(period.first))
    values = struct(*(name for name in profiles.columns if name not in keys))
    latest_profiles = (
        profiles.filter(first_hour <= period.last)
        .groupBy(*keys, first_hour.alias("first_hour"))
        .agg(max_by(values, struct("frozen_at", "snapshot_tag")).alias("winner"))
    )
    next_start = lead("first_hour", default=period.last + 1).over(
        Window.partitionBy(*keys).orderBy("first_hour")
    )
    return latest_profiles.select(
        *keys, "winner.*", "first_hour", (next_start - 1).alias("last_hour")
    )


def with_epoch(zone_hours: DataFrame, profiles: DataFrame, period: Period) -> DataFrame:
    """Add ``epoch_start``, the latest ``frozen_at`` strictly before ``hour``, dropping rows that have none.

    The broadcast side has at most one row per hour of the period.
    """
    snapshots = profiles.select("frozen_at", "snapshot_tag")
    epochs = get_active_profiles(snapshots, period, []).select(
        col("frozen_at").alias("epoch_start"),
        explode(sequence("first_hour", "last_hour")).alias("hour"),
    )
    return zone_hours.join(broadcast(epochs), "hour")
