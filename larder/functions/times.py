"""Date and time helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = (timestamp - timestamp.utcoffset()).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def in_years(column: str, years: Iterable[int]) -> Column:
    """Return true if the timestamp is in one of the years. Supports Parquet predicate pushdown."""
    year_ranges = [
        (datetime.min.replace(year=year), datetime.max.replace(year=year))
        for year in years
    ]
    predicates = [
        F.col(column).between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
        for start, end in year_ranges
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def to_day(column: str) -> Column:
    """Cast the timestamp to a date."""
    return F.col(column).cast("date")


def to_week_start(column: str) -> Column:
    """Truncate the timestamp to the Monday of its week."""
    return F.trunc(to_day(column), "week")


def to_month_start(column: str) -> Column:
    """Truncate the timestamp or date to the first day of its month."""
    return F.trunc(to_day(column), "month")


def month_index(column: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(column) * 12 + F.month(column) - 1


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.expr(
        f"floor((unix_date(date({column})) * 86400L + hour({column}) * 3600"
        f" + minute({column}) * 60 + second({column})) / {bucket_seconds})"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact elapsed seconds between two timestamps as a decimal."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18, 6)")
