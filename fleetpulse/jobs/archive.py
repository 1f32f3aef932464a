"""Compact the closed months of the trusted layers from many small company-day files into a few large ones.

A month is copied, read back and verified before it counts as archived, so a run can be interrupted at any point.
Months without new live files are skipped, and late rows are merged into their month on the next run. This job deletes
nothing: :meth:`TieredLayer.superseded` lists the files that the archive has made redundant.
"""

import calendar
import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.times import as_date, date_range
from fleetpulse.jobs.daily_batch import load_changed
from fleetpulse.jobs.progress import fingerprint
from fleetpulse.schemas import COMPANY_DAY_KEYS, PROCESSES, TELEMETRY, Layer
from fleetpulse.sinks.layers import RAW_LOCAL_FS_OPTIONS, list_date_partitions
from fleetpulse.sources import landed
from fleetpulse.sources.archive import TieredLayer
from fleetpulse.sources.trusted import tiered
from fleetpulse.workspace import (
    list_children,
    resolve_output_dir,
    run_concurrently,
    get_folder_size,
)

LAYERS = (TELEMETRY, PROCESSES)
# A month is closed once more than this many days have passed since its last day.
GRACE_DAYS = 7
ROWS_PER_FILE = 5_000_000

_log = logging.getLogger(__name__)


class CompactionStats(NamedTuple):
    """File count and total size of a month before and after its compaction into ``folder``."""

    folder: str
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int

    def __str__(self) -> str:
        return "{}: {:,} files of {:,} bytes became {:,} of {:,} bytes".format(*self)


def archive_closed_months(
    spark: SparkSession, output_dir: str, today: date
) -> list[CompactionStats]:
    """Archive every month of both layers that is closed as of ``today`` and has unarchived live files."""

    def archive_layer(tiered_layer: TieredLayer) -> list[CompactionStats]:
        months = sorted(
            {
                day.replace(day=1)
                for day in list_date_partitions(spark, tiered_layer.live)
            }
        )
        closed_months = [
            month
            for month in months
            if (today - _last_day_of_month(month)).days > GRACE_DAYS
        ]
        return [
            stats
            for month in closed_months
            if (stats := archive_month(tiered_layer, month))
        ]

    tasks = [
        partial(archive_layer, tiered(spark, layer, output_dir)) for layer in LAYERS
    ]
    return [
        stats
        for layer_stats in run_concurrently(spark, *tasks)
        for stats in layer_stats
    ]


def archive_month(
    tiered_layer: TieredLayer, month: date, rows_per_file: int = ROWS_PER_FILE
) -> CompactionStats | None:
    """Write a new archive version of the month starting on ``month``, sorted for data skipping by date and company."""
    spark = tiered_layer.spark
    days = date_range(month, _last_day_of_month(month))
    live_files, live_bytes = (
        tiered_layer.fresh_files(days).agg(F.count("*"), F.sum("length")).first()
    )
    if not live_files:
        return None
    previous_dir = tiered_layer.versions(days).get(month)
    version_dir = tiered_layer.next_version(month)
    df = tiered_layer.read(days, tiered_layer.schema.names).drop("store")
    checksum = _compute_checksum(df)
    sort_keys = [*COMPANY_DAY_KEYS, "seq"]
    sorted_df = df.repartitionByRange(
        checksum.rows // rows_per_file + 1, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.write.options(compression="zstd", **RAW_LOCAL_FS_OPTIONS).parquet(
        f"{version_dir}/rows"
    )
    if (
        _compute_checksum(
            spark.read.schema(tiered_layer.schema).parquet(f"{version_dir}/rows")
        )
        != checksum
    ):
        raise RuntimeError(
            f"The rows in {version_dir} differ from their source, which stays in use."
        )
    tiered_layer.live_files(days).select("name").hint("rebalance").write.options(
        **RAW_LOCAL_FS_OPTIONS
    ).parquet(f"{version_dir}/absorbed")
    previous_files, previous_bytes = (
        _get_file_stats(spark, previous_dir) if previous_dir else (0, 0)
    )
    return CompactionStats(
        version_dir,
        live_files + previous_files,
        live_bytes + previous_bytes,
        *_get_file_stats(spark, version_dir),
    )


def build_inventory(spark: SparkSession, layer: Layer, output_dir: str) -> DataFrame:
    """Summarize a layer's rows by company, date and storage tier."""
    aggregations = alias_columns(
        stored_rows=F.count("*"),
        distinct_seqs=F.count_distinct("seq"),
        displays=F.count_distinct("id_display"),
        first_minute=F.min("minute_ts"),
        last_minute=F.max("minute_ts"),
    )
    df = tiered(spark, layer, output_dir).read(
        columns=[*COMPANY_DAY_KEYS, "seq", "id_display", "minute_ts"]
    )
    inventory_df = df.groupBy("id_empresa", "report_date", "store").agg(*aggregations)
    return inventory_df.select(F.lit(layer.name).alias("layer"), "*")


def _last_day_of_month(month: date) -> date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])


def _compute_checksum(df: DataFrame) -> Row:
    return df.agg(F.count("*").alias("rows"), fingerprint(*df.columns)).first()


def _get_file_stats(spark: SparkSession, version_dir: str) -> tuple[int, int]:
    rows_dir = f"{version_dir}/rows"
    return sum(
        name.endswith(".parquet") for name in list_children(spark, rows_dir)
    ), get_folder_size(spark, rows_dir)


def trusted_layer_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both trusted layers, archive the months closed as of the latest ``received_at``, and return the inventory."""
    output_dir = resolve_output_dir(spark, "trusted_archive", output_dir)
    run_concurrently(
        spark,
        *(
            partial(load_changed, spark, layer, data_dir, output_dir, None)
            for layer in LAYERS
        ),
    )
    received_at_dfs = (
        landed.table(spark, data_dir, layer.landed_table).select("received_at")
        for layer in LAYERS
    )
    if (
        today := DataFrame.union(*received_at_dfs)
        .agg(F.max(as_date("received_at")))
        .first()[0]
    ):
        for stats in archive_closed_months(spark, output_dir, today):
            _log.info("%s", stats)
    return DataFrame.union(
        *(build_inventory(spark, layer, output_dir) for layer in LAYERS)
    )
