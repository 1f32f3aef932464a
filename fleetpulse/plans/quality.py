"""Data quality checks on the landed data, and recovery of rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.bits import block_bit_mask, block_index, has_bit
from fleetpulse.functions.columns import (
    any_of,
    case_when,
    null_as_false,
    alias_columns,
    with_computed,
)
from fleetpulse.functions.times import (
    MICROSECOND,
    as_date,
    time_diff,
    hour_start,
    parse_fallback_time,
    parse_time,
    shift_time,
)
from fleetpulse.operators.heartbeats import build_hourly_masks
from fleetpulse.operators.normalize import (
    normalize_valid_rows,
    get_rejected_rows,
    without_non_finite,
)
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import SERIES_KEYS
from fleetpulse.settings import LOST_PING_SENTINEL, ON_TIME_MIN
from fleetpulse.sources import landed
from fleetpulse.sources.uploads import UPLOAD_SCHEMAS, classify_uploads, with_lines

PERCENTAGE_COLUMNS = ("cpu_percentual", "ram_percentual", "disco_percentual")


def compute_daily_quality(
    raw_telemetry: DataFrame, on_time_min: int = ON_TIME_MIN
) -> DataFrame:
    """Count duplicate, late, incomplete and out-of-range rows per company and landing date."""
    count_aggs = {
        "total_rows": F.count("*"),
        # Rows with the same seq are duplicates. A bitmask counts each seq once and shuffles a block as one value.
        "copies": F.count("*") - F.bit_count(F.bit_or(block_bit_mask("seq"))),
        "bad_time": F.count_if(F.col("captured_at").isNull()),
        "missing_id": F.count_if(any_of(F.col(name).isNull() for name in SERIES_KEYS)),
        "missing_measure": F.count_if(
            any_of(F.col(name).isNull() for name in (*PERCENTAGE_COLUMNS, "latencia"))
        ),
        "out_of_range": F.count_if(
            any_of(~F.col(name).between(0, 100) for name in PERCENTAGE_COLUMNS)
        ),
        "lost_pings": F.count_if(F.col("latencia") == LOST_PING_SENTINEL),
        "late_rows": F.count_if(
            F.col("received_at") > shift_time("captured_at", on_time_min)
        ),
    }
    max_delay_s = F.floor(F.max("delay_us").cast("decimal(20,0)") / 10**6).cast("long")
    return (
        with_computed(
            without_non_finite(raw_telemetry), "captured_at", parse_time("data_hora")
        )
        .groupBy(
            "id_empresa",
            as_date("received_at").alias("landed_date"),
            block_index("seq"),
        )
        .agg(
            *alias_columns(
                **count_aggs,
                delay_us=F.max(time_diff("captured_at", "received_at", MICROSECOND))
            )
        )
        .groupBy("id_empresa", "landed_date")
        .agg(
            *alias_columns(
                **{name: F.sum(name) for name in count_aggs}, max_delay_s=max_delay_s
            )
        )
    )


def recover_timestamps(raw_telemetry: DataFrame) -> DataFrame:
    """Parse rejected timestamps with the fallback formats, flagging rows whose minute no valid row covers."""
    reparsed = (
        get_rejected_rows(raw_telemetry, required=())
        .select("seq", "id_display", "data_hora")
        .distinct()
        .withColumn("recovered", parse_fallback_time("data_hora"))
        .select("seq", "id_display", "data_hora", "recovered.*")
    )
    coverage_masks = build_hourly_masks(
        normalize_valid_rows(raw_telemetry, required=["id_display"]), ["id_display"]
    )
    is_covered = null_as_false(has_bit("minutes", F.minute("minute_ts")))
    fills_gap = (
        F.col("id_display").isNotNull() & F.col("minute_ts").isNotNull() & ~is_covered
    )
    return (
        reparsed.withColumn("hour_start", hour_start("minute_ts"))
        .transform(spread_join, coverage_masks, ["id_display", "hour_start"], "left")
        .select(*reparsed.columns, fills_gap.alias("fills_gap"))
    )


def audit_uploads(files: DataFrame) -> DataFrame:
    """Classify each upload by file name and compare its header with the expected schema."""
    expected_header = case_when(
        (F.col("kind") == kind, F.lit(schema.names))
        for kind, schema in UPLOAD_SCHEMAS.items()
    )
    audit_cols = alias_columns(
        data_lines=F.greatest(F.size("lines") - 1, F.lit(0)).cast("long"),
        missing_columns=F.sort_array(F.array_except(expected_header, "header")),
        unknown_columns=F.sort_array(F.array_except("header", expected_header)),
        reordered=F.array_intersect("header", expected_header)
        != F.array_intersect(expected_header, "header"),
    )
    is_csv = F.col("object_key").endswith(".csv").alias("is_csv")
    return with_lines(classify_uploads(files)).select(
        "object_key", "kind", "file_date", is_csv, "selected", *audit_cols
    )


def telemetry_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of duplicate, late, incomplete and out-of-range telemetry per company and landing date."""
    return compute_daily_quality(landed.table(spark, data_dir, "raw_telemetry"))


def lenient_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovered capture time of telemetry rejected for its timestamp format."""
    return recover_timestamps(landed.table(spark, data_dir, "raw_telemetry"))


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every upload with its kind, date and header mismatches."""
    return audit_uploads(landed.table(spark, data_dir, "raw_files"))
