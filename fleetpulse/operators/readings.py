"""Deduplication of validated rows into readings and process samples.

After this step a display has at most 1,440 rows per day, regardless of how many duplicates were sent. Downstream
windows are partitioned by day and rely on that bound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import all_of
from fleetpulse.operators.ranking import first_per_group
from fleetpulse.schemas import SERIES_KEYS


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, the predicate is pushed down to the scan."""
    return df.filter(all_of(F.isnotnull(name) for name in columns))


def filter_by_company(df: DataFrame, company_id: int | None) -> DataFrame:
    """Filter to one company, or return all rows if ``company_id`` is ``None``."""
    return df if company_id is None else df.filter(F.col("id_empresa") == company_id)


def deduplicate_by_minute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` and minute, keeping the row with the lowest ``seq``."""
    return first_per_group(df, [*keys, "minute_ts"], "seq")


def extract_readings(telemetry: DataFrame) -> DataFrame:
    """Drop rows with a null company, zone or display, then deduplicate by display and minute."""
    return deduplicate_by_minute(
        filter_not_null(telemetry, *SERIES_KEYS), ["id_display"]
    )


def get_latest_readings(telemetry: DataFrame) -> DataFrame:
    """Return each display's latest reading by capture time."""
    return first_per_group(
        filter_not_null(telemetry, *SERIES_KEYS),
        ["id_display"],
        F.desc("minute_ts"),
        "seq",
    )


def extract_process_samples(processes: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null display, pid or ``required`` column, then deduplicate by display, pid and minute."""
    return deduplicate_by_minute(
        filter_not_null(processes, "id_display", "pid", *required),
        ["id_display", "pid"],
    )
