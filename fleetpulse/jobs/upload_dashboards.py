"""Run the daily pipeline end to end: load agent CSV uploads into the trusted layer and publish the process dashboards."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.jobs import top_processes
from fleetpulse.jobs.outcome import Outcome, report_missing
from fleetpulse.jobs.trusted import store_uploads
from fleetpulse.operators.dates import collect_distinct_dates, filter_by_dates
from fleetpulse.plans.processes import machine_minutes
from fleetpulse.schemas import PROCESSES, TELEMETRY, Layer
from fleetpulse.sources import landed
from fleetpulse.sources.trusted import filed_uploads
from fleetpulse.sources.uploads import classify_uploads
from fleetpulse.workspace import resolve_output_dir, run_concurrently


def run(
    files_df: DataFrame,
    displays_df: DataFrame,
    output_dir: str,
    dates: Sequence[date] | None = None,
) -> Outcome:
    """Load and publish the uploads whose file date is in ``dates`` (default: all), and return the published records.

    Each date is processed independently: its dashboards are built from its files regardless of when the rows were
    captured, and a rerun overwrites all of its output. Deduplication keeps the first row by file name and line number.
    Dates without files are left unchanged.
    """
    spark = files_df.sparkSession
    file_dates = collect_distinct_dates(
        filter_by_dates(
            classify_uploads(files_df).filter("selected"), dates, "file_date"
        ),
        "file_date",
    )

    def load_layer(layer: Layer) -> DataFrame:
        store_uploads(files_df, layer, output_dir, file_dates, whole_dates=True)
        return filed_uploads(spark, layer, output_dir, file_dates).withColumn(
            "seq", F.struct("object_key", "line_no")
        )

    telemetry_df, processes_df = run_concurrently(
        spark, *(partial(load_layer, layer) for layer in (TELEMETRY, PROCESSES))
    )
    minutes_df = machine_minutes(
        telemetry_df, processes_df, displays_df, within=["file_date"]
    )
    records_df = top_processes.publish_minutes(
        minutes_df.withColumnRenamed("file_date", "report_date"), output_dir, file_dates
    )
    result_df = records_df.select(F.col("report_date").alias("file_date"), "*").drop(
        "report_date"
    )
    return Outcome(result_df, report_missing("uploads", dates, file_dates))


def uploads_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all dated uploads, publish each company's top processes, and return the published records."""
    files_df = landed.read_validated_table(spark, data_dir, "raw_files")
    displays_df = landed.read_displays(spark, data_dir)
    return run(
        files_df,
        displays_df,
        resolve_output_dir(spark, "upload_dashboards", output_dir),
    ).rows
