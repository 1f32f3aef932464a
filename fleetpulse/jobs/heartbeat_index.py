"""Maintain a persistent index of the minutes in which each display reported, with one row per series and hour.

The period reports need the full history to determine fleet size and detect outages of any length. With the index,
a daily run aggregates telemetry only for new and changed dates, and reads all other dates from the index.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.times import as_date
from fleetpulse.jobs.progress import Progress, fingerprint
from fleetpulse.operators.dates import collect_distinct_dates, filter_by_dates
from fleetpulse.operators.heartbeats import build_reading_masks
from fleetpulse.schemas import DATE, LONG, TIME, make_schema
from fleetpulse.sinks.layers import read_layer, overwrite_partitions
from fleetpulse.sources import landed
from fleetpulse.workspace import resolve_output_dir

INDEX_SCHEMA = make_schema(
    id_empresa=LONG,
    id_zona=LONG,
    id_display=LONG,
    report_date=DATE,
    hour_start=TIME,
    minutes=LONG,
)


def refresh_index(telemetry_df: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally index new and changed dates, and return the full index.

    A missing date would look like a fleet-wide outage, so every date is checked for changes, using only ``seq``.
    """
    progress = Progress(
        telemetry_df.groupBy("report_date").agg(fingerprint("seq")),
        f"{output_dir}/state/heartbeat_index",
    )
    if pending_dates := collect_distinct_dates(progress.pending):
        update(telemetry_df, output_dir, pending_dates)
        progress.finish()
    return read_layer(telemetry_df.sparkSession, _index_path(output_dir), INDEX_SCHEMA)


def update(
    telemetry_df: DataFrame, output_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Reindex ``dates`` (default: all) and return the full index. ``telemetry_df`` must contain all rows for those dates."""
    masks_df = build_reading_masks(filter_by_dates(telemetry_df, dates)).withColumn(
        "report_date", as_date("hour_start")
    )
    overwrite_partitions(masks_df, _index_path(output_dir), ["report_date"])
    return read_layer(telemetry_df.sparkSession, _index_path(output_dir), INDEX_SCHEMA)


def _index_path(output_dir: str) -> str:
    return f"{output_dir}/trusted/heartbeat_index"


def heartbeat_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all telemetry and return hourly bitmasks per display. Bit n of ``minutes`` is set if minute n has a reading."""
    return update(
        landed.read_telemetry(spark, data_dir),
        resolve_output_dir(spark, "heartbeat_index", output_dir),
    )
