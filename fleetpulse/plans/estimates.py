"""Approximate fleet-wide statistics from bounded-size sketches, for when an exact result would shuffle every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns, named_struct
from fleetpulse.operators.readings import filter_not_null, extract_readings
from fleetpulse.settings import ALERT_THRESHOLDS, AlertThreshold
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 1_000

# Minimum fraction of all process rows for a process name to count as frequent.
MIN_FREQUENCY_RATIO = 0.0015

# A frequent-items sketch of this size has a count error below 0.0005 of the total row count.
MAX_TRACKED_NAMES = 10_000
SKETCH_MERGE_TASKS = 256


def estimate_metric_percentiles(
    readings: DataFrame, thresholds: Sequence[AlertThreshold] = ALERT_THRESHOLDS
) -> DataFrame:
    """Estimate each metric's percentiles per company, plus a fleet-wide rollup with a null company."""
    summaries = []
    for threshold in thresholds:
        value = F.when(F.col(threshold.column) >= 0, F.col(threshold.column))
        summaries.append(
            named_struct(
                metric=F.lit(threshold.metric),
                value_count=F.count(value),
                above_limit=F.count_if(value > threshold.ceiling),
                percentiles=F.percentile_approx(
                    value, list(PERCENTILES.values()), PERCENTILE_ACCURACY
                ),
            )
        )
    return (
        readings.rollup("id_empresa")
        .agg(F.array(*summaries).alias("summaries"))
        .select("id_empresa", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {
                name: F.col("percentiles")[index]
                for index, name in enumerate(PERCENTILES)
            }
        )
        .drop("percentiles")
    )


def estimate_frequent_names(
    raw_processes: DataFrame, min_frequency: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Estimate which process names occur in at least ``min_frequency`` of all rows, without shuffling the long tail.

    Each task builds one sketch. The sketches are merged in two stages, so no single task has to merge them all.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("nome"),
        F.lit(MAX_TRACKED_NAMES),
        F.lit(MAX_TRACKED_NAMES),
    )
    partial_counts = materialize(
        filter_not_null(raw_processes, "nome")
        .groupBy((F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("merge_task"))
        .agg(*alias_columns(names=top_k, rows=F.count("*")))
    )
    return (
        partial_counts.select(F.inline("names"))
        .groupBy(F.col("item").alias("nome"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", partial_counts.agg(F.sum("rows")).scalar())
        .filter(F.col("estimated_rows") >= min_frequency * F.col("total_rows"))
    )


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's approximate CPU, RAM, disk and latency percentiles, with counts above the alert thresholds."""
    return estimate_metric_percentiles(
        extract_readings(landed.read_telemetry(spark, data_dir))
    )


def approx_frequent_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent process names across the fleet."""
    return estimate_frequent_names(landed.table(spark, data_dir, "raw_processes"))
