"""Calendar periods as consecutive integer indexes, so the previous period is ``period - 1``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    pmod,
    to_date,
    unix_date,
)

# The Unix epoch, 1970-01-01, was a Thursday (weekday 3, with Monday as 0).
_EPOCH_WEEKDAY = 3


@dataclass(frozen=True)
class Grain:
    """A time granularity and the name of the report column that holds its period start date."""

    column: str
    number: Callable[[Column], Column]
    first_day: Callable[[Column], Column]

    def of(self, timestamp: str | Column) -> Column:
        """Return the index of the period that contains a date or timezone-naive timestamp."""
        return self.number(to_date(timestamp))

    def label(self, period_col: str = "period", name: str | None = None) -> Column:
        """Convert a period index to its start date, aliased as a report column."""
        return self.first_day(col(period_col)).alias(name or self.column)


DAY = Grain("activity_day", unix_date, date_from_unix_date)

WEEK = Grain(
    "activity_week",
    lambda day: floor((unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int"),
    lambda week: date_from_unix_date(week * 7 - _EPOCH_WEEKDAY),
)

MONTH = Grain(
    "activity_month",
    lambda day: F.year(day) * 12 + F.month(day) - 1,
    lambda month: make_date(floor(month / 12).cast("int"), pmod(month, 12) + 1, lit(1)),
)

YEAR = Grain("activity_year", F.year, lambda year: make_date(year, lit(1), lit(1)))
