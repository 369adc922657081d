"""Date and timestamp helpers.

The tables store timezone-naive timestamps, and nothing here depends on the session time zone.
Date filters compare the raw column with two literals to allow predicate pushdown.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    replace,
    sequence,
    timestamp_add,
    trunc,
    try_element_at,
)

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def format_date_key(day: date) -> str:
    """Format a date as the ``yyyyMMdd`` key used for partitions and output directories."""
    return day.strftime("%Y%m%d")


def days_before(day: date, num_days: int) -> date:
    return day - timedelta(days=num_days)


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` months and return the first day of that month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_name(day: date) -> str:
    return MONTH_NAMES[day.month - 1]


def moment(day: date, hour: int = 0) -> Column:
    """Return a timestamp literal for ``day`` at ``hour`` (midnight by default)."""
    return lit(f"{day.isoformat()} {hour:02d}:00:00").cast("timestamp_ntz")


def to_date_column(column: str) -> Column:
    return col(column).cast("date")


def to_date_key(column: str) -> Column:
    """Format a timestamp as ``yyyyMMdd``. ``date_format`` would use the session time zone."""
    return replace(to_date_column(column).cast("string"), lit("-"))


def truncate_to_month(column: str) -> Column:
    return trunc(to_date_column(column), "month")


def to_month_name(month_number: Column | str) -> Column:
    return try_element_at(lit(list(MONTH_NAMES)), month_number)


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would use the session time zone."""
    return timestamp_add(
        "HOUR", F.hour(column), to_date_column(column).cast("timestamp_ntz")
    )


def to_epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(
        f"(`{column}` - timestamp_ntz'1970-01-01') div interval '0.000001' second"
    )


def elapsed_time(unit: str, start: Column, end: Column) -> Column:
    """Count whole units between timestamps. ``timestamp_diff`` would use the session time zone."""
    return call_function("div", end - start, expr(f"interval 1 {unit}"))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def ending(cls, last: date, num_days: int) -> DayRange:
        return cls(days_before(last, num_days - 1), last)

    @classmethod
    def before(cls, day: date, num_days: int) -> DayRange:
        return cls.ending(days_before(day, 1), num_days)

    @classmethod
    def month(cls, day: date) -> DayRange:
        return cls(shift_month(day, 0), days_before(shift_month(day, 1), 1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the range."""
        return sorted({shift_month(day, 0) for day in self.days()})

    def holds(self, column: str) -> Column:
        """Return a predicate for whether the timestamp in ``column`` falls within the range."""
        end = self.last + timedelta(days=1)
        return (col(column) >= moment(self.first)) & (col(column) < moment(end))

    def holds_stamp(self, column: str = "ds") -> Column:
        return col(column).between(
            format_date_key(self.first), format_date_key(self.last)
        )

    def as_array(self) -> Column:
        return sequence(lit(self.first), lit(self.last))

    def each_day(self) -> Column:
        """Explode into one row per day in the range."""
        return explode(self.as_array())

    def each_month(self) -> Column:
        """Explode into one row per month that overlaps the range."""
        return explode(lit(self.months()))
