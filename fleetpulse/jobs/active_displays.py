"""Approximate distinct active displays over trailing windows, from one HyperLogLog sketch per company and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fleetpulse.operators.readings import filter_not_null
from fleetpulse.schemas import COMPANY_DAY_KEYS, DATE, LONG, make_schema
from fleetpulse.sinks.state import KeyedTable
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize, resolve_output_dir

SKETCH_SCHEMA = make_schema(id_empresa=LONG, report_date=DATE, sketch=BinaryType())
TRAILING_WINDOW_DAYS = (1, 7, 14, 30)

# Each sketch has 2^14 buckets: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def update_sketches(telemetry: DataFrame, output_dir: str) -> DataFrame:
    """Merge telemetry into the stored sketches and return the full table. Reprocessing rows is idempotent."""
    table = KeyedTable(
        telemetry.sparkSession,
        f"{output_dir}/state/display_sketches",
        SKETCH_SCHEMA,
        COMPANY_DAY_KEYS,
    )
    sketch = F.hll_sketch_agg("id_display", SKETCH_BITS).alias("sketch")
    # Spark falls back to sort-based aggregation with many groups, so deduplicate to one row per display and date first.
    active = (
        filter_not_null(telemetry, "id_empresa", "id_display")
        .select(*COMPANY_DAY_KEYS, "id_display")
        .distinct()
    )
    updates = materialize(active.groupBy(*COMPANY_DAY_KEYS).agg(sketch))
    stored = table.read().join(updates, list(COMPANY_DAY_KEYS), "left_semi")
    table.upsert(
        updates.unionByName(stored)
        .groupBy(*COMPANY_DAY_KEYS)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return table.read()


def estimate_trailing_counts(
    sketches: DataFrame, window_days: Sequence[int] = TRAILING_WINDOW_DAYS
) -> DataFrame:
    """Estimate active displays for the windows ending on each date, per company and fleet-wide (null company)."""
    daily_sketches = sketches.groupingSets(
        [COMPANY_DAY_KEYS, ["report_date"]], *COMPANY_DAY_KEYS
    ).agg(F.hll_union_agg("sketch").alias("sketch"))
    date_window = Window.partitionBy("id_empresa").orderBy(F.unix_date("report_date"))
    unions = {
        days: F.hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    estimates = [
        F.hll_sketch_estimate(union).alias(f"active_{days}d")
        for days, union in unions.items()
    ]
    return daily_sketches.select("id_empresa", "report_date", *estimates)


def approx_active_displays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each company's active displays over the trailing 1, 7, 14 and 30 days."""
    output_dir = resolve_output_dir(spark, "active_displays", output_dir)
    return estimate_trailing_counts(
        update_sketches(landed.read_telemetry(spark, data_dir), output_dir)
    )
