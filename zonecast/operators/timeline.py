"""Compute trailing time windows for all evaluation hours at once.

The windows run over rows pre-aggregated to one per series and hour, with the hour index in
``hour``. Series length is therefore bounded by the number of hours, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, expr, lead, least, sequence, when

from zonecast.functions.clock import Period, timestamp_literal, time_of


def zone_time_window() -> WindowSpec:
    """Return a window partitioned by zone and ordered by hour."""
    return Window.partitionBy("zone_id").orderBy("hour")


def collapse_shared_hours(
    df: DataFrame, period: Period, window_hours: int
) -> DataFrame:
    """Keep rows in any evaluation window, and assign one ``hour_ts`` to the rows common to all windows.

    Window contents are unchanged, but far fewer hours remain to aggregate: just one for a single evaluation.
    """
    covered_period = Period(
        time_of(period.first - window_hours + 1), time_of(period.last + 1)
    )
    shared_period = Period(
        time_of(period.last - window_hours + 1), time_of(period.first + 1)
    )
    collapsed_ts = when(
        shared_period.holds("hour_ts"), timestamp_literal(time_of(period.first))
    ).otherwise(col("hour_ts"))
    return df.filter(covered_period.holds("hour_ts")).withColumn(
        "hour_ts", collapsed_ts
    )


def _evaluation_hours(period: Period, first: str, last: str) -> Column:
    """Return the evaluation hours between two SQL expressions; a null ``last`` means the end of the period."""
    first = f"greatest({first}, {period.first})"
    first = f"{first} + pmod({period.first} - {first}, {period.step})"
    last = f"least({last}, {period.last})"
    return expr(
        f"if({first} <= {last}, sequence({first}, {last}, {period.step}L), null)"
    )


def explode_to_windows(
    hourly: DataFrame, period: Period, window_hours: int
) -> DataFrame:
    """Explode each row into one row per evaluation window that contains it.

    ``hour`` becomes the evaluation hour and ``age`` is the row's age in hours at that point. Each
    window is then summed independently, so an extreme value cannot corrupt later windows as it would
    in a running total. Intended for a single series: the result has ``window_hours`` rows per hour.
    """
    exploded = hourly.withColumn(
        "_as_of",
        explode(_evaluation_hours(period, "hour", f"hour + {window_hours - 1}")),
    )
    return exploded.withColumns(
        {"age": expr("_as_of - hour"), "hour": col("_as_of")}
    ).drop("_as_of")


def compute_rolling_counts(
    hourly: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    period: Period,
    window_hours: int | str,
) -> DataFrame:
    """Sum the integer ``count_cols`` over the trailing ``window_hours``, per series and evaluation hour.

    A row is added when it enters the window and subtracted when it leaves, so the cost does not
    depend on ``window_hours``, which may also be a column name. Each series has a row for every
    evaluation from its first hour onward.
    """
    signed = hourly.selectExpr("*", "explode(array(1, -1)) AS _sign")
    deltas = signed.withColumn(
        "hour", expr(f"if(_sign > 0, hour, hour + {window_hours})")
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY hour"
    running_totals = deltas.selectExpr(
        *keys,
        "hour AS _from",
        f"lead(hour) OVER ({window_spec}) - 1 AS _until",
        *(
            f"sum(_sign * {name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in count_cols
        ),
    )
    return running_totals.select(
        *keys,
        explode(_evaluation_hours(period, "_from", "_until")).alias("hour"),
        *count_cols,
    )


def fill_following_hours(zone_hours: DataFrame, max_fill_hours: int) -> DataFrame:
    """Add a null-valued row for each missing hour up to ``max_fill_hours`` after a row of the same zone."""
    hour = col("hour")
    fill_end = least(lead("hour").over(zone_time_window()) - 1, hour + max_fill_hours)
    filled = zone_hours.withColumn("_until", fill_end).withColumn(
        "_filled", explode(sequence(hour, col("_until")))
    )
    value_cols = [
        name for name in zone_hours.columns if name not in ("zone_id", "hour")
    ]
    return filled.selectExpr(
        "zone_id",
        "_filled AS hour",
        *(f"if(_filled = hour, {name}, null) AS {name}" for name in value_cols),
    )
