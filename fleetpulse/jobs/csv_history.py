"""Export the trusted history as CSV files, and read it back as a single heartbeat time series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.operators.heartbeats import (
    build_hourly_masks,
    minute_bit,
    masks_to_intervals,
    with_downtime,
)
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.schemas import PROCESSES, SERIES_KEYS, TELEMETRY, Layer
from fleetpulse.sinks.layers import CSV_DIALECT, overwrite_partitions
from fleetpulse.sources import landed
from fleetpulse.sources.trusted import (
    CSV_HEADERS,
    CSV_MINUTE_FORMAT,
    csv_rows,
    export_schema,
)
from fleetpulse.workspace import materialize, resolve_output_dir, run_concurrently

HISTORY_FOLDER = "history"
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def export(
    rows: DataFrame,
    layer: Layer,
    output_dir: str,
    per_company: bool = False,
    zipped: bool = False,
) -> None:
    """Write trusted rows as self-contained CSV files with headers, overwriting their date or company-day partitions."""
    data_columns = {
        header: CSV_HEADERS.get(header, header) for header in export_schema(layer).names
    }
    partition_columns = (
        {"day": "report_date", "company": "id_empresa"}
        if per_company
        else {"day": "report_date"}
    )
    export_df = rows.select(*alias_columns(**data_columns, **partition_columns))
    path = f"{output_dir}/{HISTORY_FOLDER}/{layer.name}"
    options = {
        "timestampNTZFormat": CSV_MINUTE_FORMAT,
        **CSV_DIALECT,
        **(_FAST_GZIP_OPTIONS if zipped else {}),
    }
    overwrite_partitions(export_df, path, list(partition_columns), "csv", **options)


def compute_heartbeat_totals(history_df: DataFrame) -> DataFrame:
    """Total the rows, heartbeats and downtime per series. Both telemetry and process rows count as heartbeats."""
    is_process = F.col("is_process")
    masks_df = build_hourly_masks(
        filter_not_null(history_df, *SERIES_KEYS, "minute_ts"),
        telemetry_rows=F.count_if(~is_process),
        process_rows=F.count_if(is_process),
        telemetry_minutes=F.bit_or(F.when(is_process, 0).otherwise(minute_bit())),
    )
    masks_df = materialize(masks_df)
    count_aggs = alias_columns(
        telemetry_rows=F.sum("telemetry_rows"),
        process_rows=F.sum("process_rows"),
        heartbeats=F.sum(F.bit_count("minutes")),
        process_only=F.sum(F.bit_count("minutes") - F.bit_count("telemetry_minutes")),
    )
    time_aggs = alias_columns(
        first_minute=F.min("first_minute"),
        last_minute=F.max("last_minute"),
        downtime_min=F.sum("downtime_min"),
    )
    downtime_df = (
        with_downtime(masks_to_intervals(masks_df))
        .groupBy(*SERIES_KEYS)
        .agg(*time_aggs)
    )
    return (
        masks_df.groupBy(*SERIES_KEYS)
        .agg(*count_aggs)
        .join(downtime_df, list(SERIES_KEYS))
    )


def trusted_history_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export telemetry and processes as gzipped CSV, read the files back, and return heartbeat totals per display."""
    output_dir = resolve_output_dir(spark, "csv_history", output_dir)
    run_concurrently(
        spark,
        partial(
            export,
            landed.read_telemetry(spark, data_dir),
            TELEMETRY,
            output_dir,
            zipped=True,
        ),
        partial(
            export,
            landed.read_processes(spark, data_dir),
            PROCESSES,
            output_dir,
            zipped=True,
        ),
    )
    return compute_heartbeat_totals(csv_rows(spark, f"{output_dir}/{HISTORY_FOLDER}"))
