"""Heartbeat gap detection: intervals of consecutive minutes and the outages between them.

Gap detection only needs to know which minutes had a reading. Each task pre-aggregates its rows into one 60-bit
mask per series and hour before the shuffle. Duplicates set the same bit, so they add no cost, and the rows
themselves need not be sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.bits import bit_mask, run_length, run_start_positions
from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.times import as_date, time_diff, hour_start, shift_time
from fleetpulse.operators.readings import filter_not_null, extract_readings
from fleetpulse.operators.sequences import with_previous_row
from fleetpulse.schemas import SERIES_KEYS
from fleetpulse.settings import OUTAGE_TOLERANCE_MIN
from fleetpulse.workspace import materialize

# Broadcast up to this many conflicting hours (about 40 MB) to avoid shuffling the unaffected rows.
BROADCAST_HOURS = 1_000_000


def minute_bit() -> Column:
    """Return the bit representing a row's minute in its hourly mask."""
    return bit_mask(F.minute("minute_ts"))


def build_hourly_masks(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate a bitmask of the ``minutes`` that have a row, plus any extra aggregates, per ``keys`` and ``hour_start``."""
    by_hour = df.groupBy(*keys, hour_start("minute_ts").alias("hour_start"))
    return by_hour.agg(
        *alias_columns(minutes=F.bit_or(minute_bit()), **extra_aggregates)
    )


def build_reading_masks(telemetry: DataFrame) -> DataFrame:
    """Build the hourly reading masks for each series.

    When two series of a display report the same minute, the row that landed first is kept. Masks do not record
    arrival order, so these rare conflicting hours are re-read and deduplicated at row level.
    """
    valid_df = filter_not_null(telemetry, *SERIES_KEYS)
    display_hour_keys = ["id_display", "hour_start"]
    hour_window = Window.partitionBy(*display_hour_keys)
    has_overlap = F.sum(F.bit_count("minutes")).over(hour_window) > F.bit_count(
        F.bit_or("minutes").over(hour_window)
    )
    masks = materialize(
        build_hourly_masks(valid_df).withColumn("contested", has_overlap)
    )
    conflicting_masks = masks.filter("contested")
    clean_masks = masks.filter(~F.col("contested")).drop("contested")
    num_conflicts = conflicting_masks.count()
    if num_conflicts == 0:
        return clean_masks
    displays_df = conflicting_masks.select("id_display").distinct()
    hours_df = conflicting_masks.select(*display_hour_keys).distinct()
    if num_conflicts <= BROADCAST_HOURS:
        # This join does not use the capture time, so Spark pushes it down below timestamp parsing.
        valid_df = valid_df.join(F.broadcast(displays_df), "id_display", "left_semi")
        hours_df = F.broadcast(hours_df)
    conflicting_df = valid_df.withColumn("hour_start", hour_start("minute_ts")).join(
        hours_df, display_hour_keys, "left_semi"
    )
    return clean_masks.unionByName(
        materialize(build_hourly_masks(extract_readings(conflicting_df)))
    )


def truncate_masks(masks: DataFrame, last_minute: Column) -> DataFrame:
    """Remove the minutes after ``last_minute`` from the masks."""
    minutes_to_keep = F.least(time_diff("hour_start", last_minute) + 1, F.lit(60))
    in_range_masks = masks.filter(F.col("hour_start") <= last_minute)
    return in_range_masks.withColumn(
        "minutes", F.col("minutes").bitwiseAND(bit_mask(minutes_to_keep) - 1)
    )


def masks_to_intervals(masks: DataFrame) -> DataFrame:
    """Explode masks into intervals of consecutive minutes, with ``first_minute``, ``last_minute`` and ``readings``."""
    offset = F.col("_offset")
    length = run_length("minutes", offset)
    bounds = alias_columns(
        first_minute=shift_time("hour_start", offset),
        last_minute=shift_time("hour_start", offset + length - 1),
    )
    return masks.withColumn(
        "_offset", F.explode(run_start_positions("minutes", 60))
    ).select(
        *SERIES_KEYS,
        as_date("hour_start").alias("report_date"),
        *bounds,
        length.cast("long").alias("readings"),
    )


def with_downtime(
    intervals: DataFrame,
    series_keys: Sequence[str] = SERIES_KEYS,
    tolerance_min: int = OUTAGE_TOLERANCE_MIN,
) -> DataFrame:
    """Add ``downtime_min``: the duration of the outage immediately before each interval, or 0 if there is none."""
    gap = time_diff("previous.last_minute", "first_minute")
    return (
        with_previous_row(intervals, series_keys, ["last_minute"], time="first_minute")
        .withColumn("downtime_min", F.when(gap > tolerance_min, gap - 1).otherwise(0))
        .drop("previous")
    )


def compute_uptime_intervals(
    telemetry: DataFrame,
    series_keys: Sequence[str] = SERIES_KEYS,
    tolerance_min: int = OUTAGE_TOLERANCE_MIN,
) -> DataFrame:
    """Convert telemetry into uptime intervals with their preceding downtime. Intervals never cross an hour boundary."""
    return with_downtime(
        masks_to_intervals(build_reading_masks(telemetry)), series_keys, tolerance_min
    )


def intervals_to_outages(
    intervals: DataFrame, series_keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per outage, from the first missed minute (``started_at``) to the next reading (``ended_at``)."""
    downtime = F.col("downtime_min")
    bounds = alias_columns(
        started_at=shift_time("first_minute", -downtime), ended_at="first_minute"
    )
    return intervals.filter(downtime > 0).select(*series_keys, *bounds, downtime)


def detect_outages(
    telemetry: DataFrame,
    series_keys: Sequence[str] = SERIES_KEYS,
    tolerance_min: int = OUTAGE_TOLERANCE_MIN,
) -> DataFrame:
    """Detect outages from the gaps between telemetry readings."""
    return intervals_to_outages(
        compute_uptime_intervals(telemetry, series_keys, tolerance_min), series_keys
    )
