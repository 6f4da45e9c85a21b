"""Hour arithmetic on wall-clock timestamps.

All timestamps are ``timestamp_ntz``. Nothing here depends on the session time zone, so every day has
exactly 24 hours. An *hour number* is the count of whole hours since the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, minute, second, window

from zonecast.functions.numeric import parameter_sql

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
MICROS_PER_HOUR = 3_600_000_000


def _timestamp_sql(time: datetime) -> str:
    return f"TIMESTAMP_NTZ '{time.isoformat()}'"


def timestamp_literal(time: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return expr(_timestamp_sql(time))


def timestamp_parameter(time: datetime, column: str) -> Column:
    """Like :func:`timestamp_literal`, but reuses generated code when a bound on ``column`` changes between runs."""
    return expr(parameter_sql(_timestamp_sql(time), column))


def floor_hour(time: Column | str) -> Column:
    """Return the start of the one-hour tumbling window. As with any time window, rows with null timestamps are dropped."""
    return window(time, "1 hour")["start"]


def hour_number(time: str) -> Column:
    """Convert a timestamp column to its hour number."""
    return expr(f"unix_date(date({time})) * 24L + hour({time})")


def hour_start(number: str) -> Column:
    """Convert an hour number, given as a column name or SQL expression, to the hour's start timestamp."""
    return expr(f"{_timestamp_sql(EPOCH)} + INTERVAL 1 HOUR * ({number})")


def month_start(time: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return expr(f"trunc(date({time}), 'month')")


def epoch_seconds(time: str) -> Column:
    """Return whole seconds since the Unix epoch, treating the wall-clock time as UTC."""
    return hour_number(time) * 3600 + minute(time) * 60 + second(time)


def epoch_micros(time: str) -> Column:
    """Return microseconds since the Unix epoch, treating the wall-clock time as UTC."""
    return (
        (col(time) - timestamp_literal(EPOCH)).cast("decimal(20,6)") * 1_000_000
    ).cast("long")


def to_hour_number(time: datetime) -> int:
    """Convert a datetime to its hour number."""
    return (time - EPOCH) // HOUR


def time_of(number: int) -> datetime:
    """Convert an hour number to the datetime at the start of that hour."""
    return EPOCH + number * HOUR


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``, evaluated every ``step`` hours."""

    start: datetime
    end: datetime
    step: int = 1

    def __post_init__(self) -> None:
        if self.step < 1:
            raise ValueError("the step of a period must be 1 hour or more")

    @classmethod
    def of_month(cls, month: str) -> Period:
        """Create a period for a calendar month in ``yyyy-MM`` format."""
        start = datetime.strptime(month, "%Y-%m")
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def spanning(cls, months: Iterable[str]) -> Period:
        """Create a period from the start of the earliest month to the end of the latest."""
        periods = [cls.of_month(month) for month in months]
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    @classmethod
    def trailing(cls, as_of: datetime, hours: int) -> Period:
        """Create a trailing period of ``hours`` clock hours, up to and including the hour containing ``as_of``."""
        end = time_of(to_hour_number(as_of) + 1)
        return cls(end - hours * HOUR, end)

    @classmethod
    def of_hours(cls, first_hour: int, last_hour: int) -> Period:
        """Create a period covering hour numbers ``first_hour`` to ``last_hour``, inclusive."""
        return cls(time_of(first_hour), time_of(last_hour + 1))

    @property
    def hours(self) -> range:
        """Hour numbers of all evaluations."""
        return range(
            -((EPOCH - self.start) // HOUR), -((EPOCH - self.end) // HOUR), self.step
        )

    @property
    def first(self) -> int:
        """Hour number of the first evaluation."""
        return self.hours.start

    @property
    def last(self) -> int:
        """Hour number of the last evaluation."""
        return self.first + (len(self.hours) - 1) * self.step

    def every(self, hours: int) -> Period:
        """Return a copy with the step set to ``hours``."""
        return replace(self, step=hours)

    def with_lookback(self, hours: int) -> Period:
        """Return a copy that starts ``hours`` earlier and has a one-hour step."""
        return replace(self, start=self.start - hours * HOUR, step=1)

    def holds(self, time: str) -> Column:
        """Check whether the timestamp in column ``time`` falls within the period."""
        return expr(
            f"{time} >= {_timestamp_sql(self.start)} AND {time} < {_timestamp_sql(self.end)}"
        )

    def evaluates(self, number: str) -> Column:
        """Check whether an hour number is one of the period's evaluation hours."""
        return expr(
            f"{number} BETWEEN {self.first} AND {self.last} AND ({number} - {self.first}) % {self.step} = 0"
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build a time spine with one row per evaluation and its hour number in ``hour``."""
        return spark.range(self.hours.start, self.hours.stop, self.step, 1).toDF("hour")
