"""Previous-row comparisons and runs of equal state (gaps and islands) over histories of any length.

A key's full history is never sorted in a single task. Each day is processed independently, and only the rows
at day boundaries are combined across days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetpulse.functions.columns import null_as_false, alias_columns
from fleetpulse.functions.times import time_diff


def daily_window(*keys: str, time: str = "minute_ts") -> WindowSpec:
    """Return a window partitioned by ``keys`` and date, ordered by ``time``."""
    return Window.partitionBy(*keys, "report_date").orderBy(time)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    lag_columns: Sequence[str],
    time: str = "minute_ts",
    where: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``time`` and ``lag_columns`` from the key's prior row, or null if there is none.

    ``df`` must have ``report_date`` and at most one row per key and time. ``where`` filters the result and may
    reference ``previous``; non-matching rows that are not on a day boundary are dropped before the cross-day window.
    """
    day_window = daily_window(*keys, time=time)
    row_struct = F.struct(time, *lag_columns)
    predicate = F.lit(True) if where is None else where
    is_boundary = F.col("previous").isNull() | F.col("_ends_day")
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("report_date"))
    ).orderBy(time)
    return (
        df.withColumns(
            {
                "previous": F.lag(row_struct).over(day_window),
                "_ends_day": F.lead(time).over(day_window).isNull(),
            }
        )
        .filter(is_boundary | predicate)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
        )
        .filter(predicate)
        .drop("_ends_day")
    )


def readings_to_spans(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-minute span with ``first_minute``, ``last_minute`` and ``readings``."""
    minute = F.col("minute_ts")
    return readings.withColumns(
        {
            "first_minute": minute,
            "last_minute": minute,
            "readings": F.lit(1).cast("long"),
        }
    )


def merge_equal_state_spans(
    spans: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Merge each key's consecutive spans that have equal values in ``state_columns``.

    ``aggregates`` are additional aggregations over the spans of each run.
    """
    current_state = F.struct(*state_columns)
    continues_run = current_state.eqNullSafe(
        F.lag(current_state).over(_span_window(keys))
    )
    return _merge_spans(spans, keys, continues_run, state_columns, aggregates)


def merge_nearby_spans(
    spans: DataFrame, keys: Sequence[str], tolerance_min: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``tolerance_min`` minutes apart."""
    max_previous_end = F.max("last_minute").over(
        _span_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    return _merge_spans(
        spans,
        keys,
        null_as_false(time_diff(max_previous_end, "first_minute") <= tolerance_min),
        (),
        {},
    )


def compute_state_runs(
    spans: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Compute each key's maximal runs of equal ``state_columns``, merging within each day and then across days.

    ``aggregates`` are applied in both stages, so each must be able to re-aggregate its own output, as ``max`` can.
    """
    return merge_equal_state_spans(
        merge_equal_state_spans(
            spans, [*keys, "report_date"], state_columns, **aggregates
        ),
        keys,
        state_columns,
        **aggregates
    )


def _span_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("first_minute")


def _merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    continues_run: Column,
    state_columns: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    running_window = _span_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    span_aggregates = alias_columns(
        first_minute=F.min("first_minute"),
        last_minute=F.max("last_minute"),
        readings=F.sum("readings"),
    )
    return (
        spans.withColumn("_opens", ~continues_run)
        .withColumn("_run", F.count_if("_opens").over(running_window))
        .groupBy(*keys, "_run", *state_columns)
        .agg(*span_aggregates, *alias_columns(**aggregates))
        .drop("_run")
    )
