"""Date filtering helpers. The number of distinct dates is small, so they are safe to collect to the driver."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_dates(
    df: DataFrame, dates: Iterable[date] | None, column: str = "report_date"
) -> DataFrame:
    """Filter ``df`` to the given dates, or return it unchanged if ``dates`` is ``None``."""
    return df if dates is None else df.filter(F.col(column).isin(sorted(dates)))


def collect_distinct_dates(df: DataFrame, column: str = "report_date") -> list[date]:
    """Collect the distinct dates in ``df`` in ascending order."""
    return sorted(day for (day,) in df.select(column).distinct().collect())
