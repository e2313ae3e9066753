"""Calendar expressions and reporting periods. Nothing here depends on the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day names are padded to the length of the longest, "September" and "Wednesday".
NAME_WIDTH = 9
# The ``day_of_week`` values for Sunday and Saturday.
WEEKEND_DAYS = (0, 6)

_REFERENCE_SUNDAY = date(2023, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def months(cls, year: int, month: int, count: int = 1) -> "Period":
        """Return the period of ``count`` full months ending with the given month."""
        start = date(year, month, 1)
        return cls(
            shift_month(start, 1 - count), shift_month(start, 1) - timedelta(days=1)
        )

    @property
    def days(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def covers(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_name(day: Column | str) -> Column:
    return F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ")


def month_number(name: Column | str) -> Column:
    """Convert a ``month_name`` value to its month number (1 to 12)."""
    return F.month(F.to_date(F.rtrim(name), "MMMM"))


def day_name(day: Column | str) -> Column:
    return F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def weekday_name(weekday: Column | str) -> Column:
    """Convert a ``day_of_week`` value to its ``day_name``."""
    return day_name(F.date_add(F.lit(_REFERENCE_SUNDAY), weekday))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in microseconds.

    Avoids ``timestamp_diff``, which would apply the session time zone's DST transitions.
    """
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))
