"""Merge late-arriving telemetry (received after its report date) into the stored readings, and report the impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.times import as_date
from fleetpulse.jobs.progress import Progress, fingerprint
from fleetpulse.operators.dates import collect_distinct_dates
from fleetpulse.operators.heartbeats import compute_uptime_intervals
from fleetpulse.operators.readings import deduplicate_by_minute, filter_not_null
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import (
    COMPANY_DAY_KEYS,
    SERIES_KEYS,
    concat_schemas,
    reading_schema,
    make_schema,
)
from fleetpulse.settings import ALERT_THRESHOLDS
from fleetpulse.sinks.company_days import list_files, read_files, replace_company_days
from fleetpulse.sources import landed
from fleetpulse.workspace import (
    exists,
    materialize,
    materialize_and_release,
    resolve_output_dir,
    run_concurrently,
)

READINGS_SCHEMA = concat_schemas(
    reading_schema([threshold.column for threshold in ALERT_THRESHOLDS]),
    make_schema(late=BooleanType()),
)
_CANDIDATE_KEYS = ["id_empresa", "id_display", "late"]


def select_candidate_readings(telemetry_df: DataFrame) -> DataFrame:
    """Return the first on-time row and the first ``late`` row per company, display and minute.

    Final deduplication of a minute's candidates happens at read time. A late row therefore never requires rewriting
    another company's files, and the state at the close of each day can still be reconstructed.
    """
    flagged_df = filter_not_null(telemetry_df, *SERIES_KEYS).withColumn(
        "late", as_date("received_at") > F.col("report_date")
    )
    return deduplicate_by_minute(
        flagged_df.select(*READINGS_SCHEMA.names), _CANDIDATE_KEYS
    )


def merge_readings(incoming_df: DataFrame, path: str) -> None:
    """Merge the output of :func:`select_candidate_readings` into ``path``, rewriting only the affected company-days."""
    if exists(incoming_df.sparkSession, path):
        files_df = list_files(
            incoming_df.sparkSession, path, collect_distinct_dates(incoming_df)
        )
        affected_files_df = spread_join(
            files_df,
            incoming_df.select(*COMPANY_DAY_KEYS).distinct(),
            COMPANY_DAY_KEYS,
            "left_semi",
        )
        merged_df = deduplicate_by_minute(
            read_files(materialize(affected_files_df), READINGS_SCHEMA).unionByName(
                incoming_df
            ),
            _CANDIDATE_KEYS,
        )
        incoming_df = materialize_and_release(merged_df)
    replace_company_days(incoming_df, path)


def restate_company_days(telemetry_df: DataFrame, output_dir: str) -> DataFrame:
    """Store the on-time rows, merge the late ones, and compare each company-day before and after.

    Subsequent runs are incremental and merge only the company-days that have received new rows.
    """
    spark = telemetry_df.sparkSession
    path = f"{output_dir}/trusted/readings"
    progress = Progress(
        telemetry_df.groupBy(*COMPANY_DAY_KEYS).agg(fingerprint("seq")),
        f"{output_dir}/state/restatement",
    )
    if not progress.pending.isEmpty():
        changed_df = (
            telemetry_df
            if progress.is_first
            else spread_join(
                telemetry_df, progress.pending, COMPANY_DAY_KEYS, "left_semi"
            )
        )
        incoming_df = materialize_and_release(select_candidate_readings(changed_df))
        merge_readings(incoming_df.filter("NOT late"), path)
        merge_readings(incoming_df.filter("late"), path)
        progress.finish()

    stored_df = materialize(
        read_files(list_files(spark, path), READINGS_SCHEMA).select(
            *SERIES_KEYS, "minute_ts", "seq", "late"
        )
    )
    before_df, after_df = run_concurrently(
        spark,
        lambda: _aggregate_company_days(
            stored_df.filter("NOT late"), "readings_before", "downtime_before_min"
        ),
        lambda: _aggregate_company_days(
            stored_df, "readings_after", "downtime_after_min"
        ),
    )
    metric_columns = [
        "readings_before",
        "readings_after",
        "downtime_before_min",
        "downtime_after_min",
    ]
    is_restated = (F.col("readings_before") != F.col("readings_after")) | (
        F.col("downtime_before_min") != F.col("downtime_after_min")
    )
    comparison_df = before_df.join(after_df, list(COMPANY_DAY_KEYS), "full").fillna(
        0, metric_columns
    )
    return comparison_df.select(
        "id_empresa", "report_date", *metric_columns, is_restated.alias("restated")
    )


def _aggregate_company_days(
    telemetry_df: DataFrame, readings_alias: str, downtime_alias: str
) -> DataFrame:
    aggregations = {
        readings_alias: F.sum("readings"),
        downtime_alias: F.sum("downtime_min"),
    }
    return (
        compute_uptime_intervals(telemetry_df)
        .groupBy(*COMPANY_DAY_KEYS)
        .agg(*alias_columns(**aggregations))
    )


def late_rows_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each company-day's reading count and downtime before and after merging late telemetry."""
    return restate_company_days(
        landed.read_telemetry(spark, data_dir),
        resolve_output_dir(spark, "restatement", output_dir),
    )
