"""Normalise raw agent rows for the trusted layer: validation, capture time parsing and unit conversion.

All transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import case_when, with_computed
from fleetpulse.functions.numbers import finite, in_unit
from fleetpulse.functions.times import as_date, parse_time
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.schemas import TRUSTED_UNITS

OWNER_COLUMNS = ("id_empresa",)

# Cache these expressions: every plan and micro-batch uses them, and building them takes hundreds of JVM calls.
_finite = cache(finite)
_in_unit = cache(in_unit)
_parse_time = cache(parse_time)


def without_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null."""
    return rows.withColumns(
        {name: _finite(name) for name, dtype in rows.dtypes if dtype == "double"}
    )


def normalize_valid_rows(
    raw_df: DataFrame,
    required: Sequence[str] = OWNER_COLUMNS,
    keep_infinite: bool = False,
) -> DataFrame:
    """Normalise the agent rows that have non-null required columns and a valid capture time. Duplicates are kept.

    Adds ``minute_ts``, ``report_date`` and the columns converted to trusted units. Source columns are retained, and
    Spark prunes any that are unused. NaN becomes null, as do infinite values unless ``keep_infinite`` is set.
    """
    rows = (_nan_to_null if keep_infinite else without_non_finite)(
        filter_not_null(raw_df, *required)
    )
    converted_cols = {
        f"{name}_{unit}": _in_unit(name, unit)
        for name, unit in TRUSTED_UNITS.items()
        if name in raw_df.columns
    }
    return (
        with_computed(rows, "minute_ts", _parse_time("data_hora", to_minute=True))
        .filter(F.col("minute_ts").isNotNull())
        .withColumns({"report_date": as_date("minute_ts"), **converted_cols})
    )


def rejection_reason(required: Sequence[str] = OWNER_COLUMNS) -> Column:
    """Return the reason :func:`normalize_valid_rows` rejects a row, or null for a valid row."""
    null_checks = [(F.col(name).isNull(), f"missing_{name}") for name in required]
    return case_when(
        [*null_checks, (_parse_time("data_hora").isNull(), "invalid_data_hora")]
    )


def get_rejected_rows(
    raw_df: DataFrame, required: Sequence[str] = OWNER_COLUMNS
) -> DataFrame:
    """Return the rows rejected by :func:`normalize_valid_rows`, unchanged except for an added ``reason`` column."""
    return with_computed(raw_df, "reason", rejection_reason(required)).filter(
        F.col("reason").isNotNull()
    )


def _nan_to_null(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.nanvl(name, F.lit(None))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )
