"""Date helpers. Jobs resolve their dates up front so that date filters are pushed down to scans as literals."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc

ONE_DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. Empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, num_days: int = 1) -> "DayRange":
        return cls(last - (num_days - 1) * ONE_DAY, last)

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def covers(self, date_col: str = "ymd") -> Column:
        return col(date_col).between(self.first, self.last)


def get_day_range(df: DataFrame) -> DayRange | None:
    """Return the range from the earliest to the latest ``ymd``, or None if the DataFrame is empty."""
    first, last = df.agg(F.min("ymd"), F.max("ymd")).first()
    return None if first is None else DayRange(first, last)


def latest_day(df: DataFrame) -> date:
    """Return the latest ``ymd``, or the epoch for an empty DataFrame so that windows ending there select nothing."""
    return df.agg(F.max("ymd")).first()[0] or EPOCH


def get_latest_days(df: DataFrame, num_days: int) -> list[date]:
    """Return the latest ``num_days`` distinct ``ymd`` values in ascending order."""
    latest_rows = df.select("ymd").distinct().orderBy(desc("ymd")).take(num_days)
    return sorted(row.ymd for row in latest_rows)


def get_distinct_days(df: DataFrame) -> list[date]:
    """Return all distinct ``ymd`` values in ascending order."""
    return sorted(df.agg(collect_set("ymd")).first()[0])
