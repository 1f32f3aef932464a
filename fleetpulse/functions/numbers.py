"""Unit conversion and exact half-even rounding.

Rounded aggregates stay decimals while they are averaged, subtracted and compared, so floating-point error
cannot break ties. :func:`cast_decimals_to_double` converts them for output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetpulse.functions.columns import ColumnOrName, as_column, case_when

KB, MB, GB = 1024, 1024**2, 1024**3

# Divisors that convert agent units (bytes, MHz) to trusted-layer units.
UNIT_SIZES = {"mb": MB, "gb": GB, "ghz": 1000}


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above every number."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def in_unit(value: ColumnOrName, unit: str) -> Column:
    """Convert ``value`` to a larger unit, rounded half-even to 2 decimal places.

    A single correctly rounded division produces a tie only if the exact quotient is one, so ``rint`` is exact
    for integer values below 3e14 and avoids per-row decimal arithmetic.
    """
    return F.rint(as_column(value) * 100.0 / UNIT_SIZES[unit]) / 100


def rate_per_second(amount: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Divide an amount with 2 decimal places by whole seconds, rounded half-even to 4 places."""
    hundredths = F.rint(as_column(amount) * 100)
    return F.rint(F.try_divide(hundredths * 100, seconds)) / 10_000


def to_decimal(value: ColumnOrName) -> Column:
    """Cast a double to the decimal given by its string representation."""
    return as_column(value).try_cast("decimal(26,10)")


def decimal_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide by an integer count, returning a decimal with 16 places, or null if the count is 0."""
    return F.try_divide(
        as_column(numerator).cast("decimal(32,10)"),
        as_column(denominator).cast("decimal(20,0)"),
    )


def round_half_even(value: ColumnOrName, scale: int) -> Column:
    """Round a decimal half-even to ``scale`` places."""
    return F.bround(value, scale).cast(DecimalType(24, scale))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exact quotient, rounded half-even to ``scale`` places."""
    return round_half_even(decimal_divide(numerator, denominator), scale)


def percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half-even."""
    return rounded_ratio(as_column(part) * 100, whole, scale)


def rounded_mean(value: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate decimals into their mean, rounding half-even only once."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``where``, returning 0 if there are none."""
    return F.coalesce(
        F.sum(value if where is None else F.when(where, as_column(value))), F.lit(0)
    )


def clamp(
    value: ColumnOrName, low: int | None = None, high: int | None = None
) -> Column:
    """Clamp ``value`` to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    cases = [] if low is None else [(value < low, low)]
    cases += [] if high is None else [(value > high, high)]
    return case_when(cases, value) if cases else value


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
