"""Utilities for sets of dates. These grow by one entry per day regardless of data volume, so they fit in an array."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def days_ending(end: date, num_days: int) -> list[date]:
    """Return the last `num_days` dates up to and including `end`."""
    return date_range(end - timedelta(days=num_days - 1), end)


def date_number(day: date) -> int:
    """Convert `day` to the YYYYMMDD integer date key used by the fact table."""
    return int(f"{day:%Y%m%d}")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from `dates`."""
    return F.expr(
        "CAST(array({}) AS array<date>)".format(", ".join(f"'{day}'" for day in dates))
    )


def date_filter(date_col: str, dates: Iterable[date]) -> Column:
    """Build a predicate matching rows where `date_col` is in `dates`. Supports partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{date_col} IN ({literals})" if literals else "false")


def distinct_dates(df: DataFrame, date_col: str = "dt") -> list[date]:
    """Collect the distinct values of `date_col` in ascending order."""
    return sorted(row[date_col] for row in df.select(date_col).distinct().collect())


def cross_join_dates(
    df: DataFrame, dates: DataFrame | Iterable[date], date_col: str = "dt"
) -> DataFrame:
    """Cross join `df` with `dates`, given as an iterable or as the `date_col` column of a DataFrame."""
    dates_array = (
        dates.agg(F.collect_set(date_col)).scalar()
        if isinstance(dates, DataFrame)
        else date_array(dates)
    )
    return df.withColumn(date_col, dates_array).withColumn(
        date_col, F.explode(date_col)
    )
