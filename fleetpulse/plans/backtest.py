"""Backtest every candidate alert threshold to find those that predict outages with the fewest false positives.

An increase between consecutive readings triggers an alert for exactly the thresholds between the two values. Each
reading is therefore processed once, as a range of thresholds, instead of once per threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.bits import bit_mask
from fleetpulse.functions.columns import alias_columns, named_struct
from fleetpulse.functions.numbers import clamp, total
from fleetpulse.functions.times import shift_time
from fleetpulse.operators.heartbeats import (
    build_hourly_masks,
    intervals_to_outages,
    masks_to_intervals,
    with_downtime,
)
from fleetpulse.operators.readings import extract_readings
from fleetpulse.operators.sequences import daily_window
from fleetpulse.operators.spreading import spread
from fleetpulse.schemas import SERIES_KEYS
from fleetpulse.settings import ALERT_THRESHOLDS, AlertThreshold
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize

MAX_THRESHOLD = 100
WARNING_MIN = 15

_MASK_BITS = 50
_MASK_STARTS = range(1, MAX_THRESHOLD + 1, _MASK_BITS)


def compute_trigger_ranges(
    readings: DataFrame, metrics: Sequence[AlertThreshold]
) -> DataFrame:
    """Return the range of integer thresholds, ``lowest`` to ``highest``, triggered by each reading and metric."""
    levels = {
        threshold.metric: _count_thresholds_below(F.col(threshold.column))
        for threshold in metrics
    }
    previous_levels = {
        f"{metric}_before": F.lag(metric, default=0).over(daily_window(*SERIES_KEYS))
        for metric in levels
    }
    range_structs = [
        named_struct(
            metric=F.lit(name), lowest=F.col(f"{name}_before") + 1, highest=name
        )
        for name in levels
    ]
    lagged = readings.select(
        *SERIES_KEYS, "report_date", "minute_ts", *alias_columns(**levels)
    ).withColumns(previous_levels)
    return lagged.select(
        *SERIES_KEYS, "minute_ts", F.inline(F.array(*range_structs))
    ).filter("lowest <= highest")


def backtest_thresholds(
    telemetry: DataFrame,
    metrics: Sequence[AlertThreshold] = ALERT_THRESHOLDS,
    warning_min: int = WARNING_MIN,
) -> DataFrame:
    """Compute alerts, outages within ``warning_min`` after an alert, and F1 score per company, metric and threshold."""
    metric_columns = [threshold.column for threshold in metrics]
    readings = materialize(
        extract_readings(telemetry).select(
            *SERIES_KEYS, "report_date", "minute_ts", *metric_columns
        )
    )
    intervals = materialize(
        with_downtime(masks_to_intervals(build_hourly_masks(readings)))
    )
    upcoming_outages = (
        intervals_to_outages(intervals)
        .withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(warning_min))))
        .groupBy(
            *SERIES_KEYS, shift_time("started_at", -F.col("lead")).alias("minute_ts")
        )
        .agg(F.collect_list("started_at").alias("coming"))
    )
    alerts = materialize(
        compute_trigger_ranges(readings, metrics).join(
            upcoming_outages, [*SERIES_KEYS, "minute_ts"], "left"
        )
    )
    # Encode threshold sets as bitmasks: Spark can hash-aggregate those, whereas arrays would need a sort.
    masks = {
        f"from_{mask_start}": _encode_threshold_mask(mask_start)
        for mask_start in _MASK_STARTS
    }
    alert_counts = alerts.groupBy("id_empresa", "metric", *alias_columns(**masks))
    alert_counts = alert_counts.agg(
        *alias_columns(alerts=F.count("*"), useful_alerts=F.count("coming"))
    )
    warned_outage_counts = (
        alerts.withColumn("started_at", F.explode("coming"))
        .groupBy(*SERIES_KEYS, "started_at", "metric")
        .agg(*(F.bit_or(mask).alias(name) for name, mask in masks.items()))
        .groupBy("id_empresa", "metric", *masks)
        .agg(F.count("*").alias("warned_outages"))
    )
    threshold_values = F.concat(
        *(
            _decode_threshold_mask(name, mask_start)
            for name, mask_start in zip(masks, _MASK_STARTS)
        )
    )
    aggregates = [
        total(name).alias(name)
        for name in ("alerts", "useful_alerts", "outages", "warned_outages")
    ]
    return _with_f1_score(
        intervals.groupBy("id_empresa")
        .agg(
            *alias_columns(
                outages=F.count_if(F.col("downtime_min") > 0),
                lowest=F.lit(1),
                highest=F.lit(MAX_THRESHOLD),
            )
        )
        .select("id_empresa", "outages", *alias_columns(**masks))
        .withColumn(
            "metric", F.explode(F.lit([threshold.metric for threshold in metrics]))
        )
        .unionByName(alert_counts, allowMissingColumns=True)
        .unionByName(warned_outage_counts, allowMissingColumns=True)
        # Repartition first, or every task would hold partial counts for all thresholds of all companies.
        .transform(spread, "id_empresa", "metric")
        .withColumn("limit_value", F.explode(threshold_values))
        .groupBy("id_empresa", "metric", "limit_value")
        .agg(*aggregates)
    )


def _count_thresholds_below(value: Column) -> Column:
    return F.coalesce(
        F.ceil(clamp(value, 1, MAX_THRESHOLD + 1)).cast("int") - 1, F.lit(0)
    )


def _encode_threshold_mask(mask_start: int) -> Column:
    """Encode the thresholds from ``lowest`` to ``highest`` as a bitmask whose lowest bit represents ``mask_start``."""
    start_bit, end_bit = (
        clamp(bound - mask_start, 0, _MASK_BITS)
        for bound in (F.col("lowest"), F.col("highest") + 1)
    )
    return bit_mask(end_bit) - bit_mask(start_bit)


def _decode_threshold_mask(mask_col: str, mask_start: int) -> Column:
    thresholds = F.sequence(F.lit(mask_start), F.lit(mask_start + _MASK_BITS - 1))
    return F.filter(
        thresholds,
        lambda threshold: F.col(mask_col).bitwiseAND(bit_mask(threshold - mask_start))
        != 0,
    )


def _with_f1_score(counts: DataFrame) -> DataFrame:
    """Add ``f1`` and ``recommended``. F1 uses a single division of exact integers, so equal scores tie exactly."""
    useful_alerts = F.col("useful_alerts").cast("decimal(18,0)")
    warned_outages = F.col("warned_outages").cast("decimal(18,0)")
    f1_score = (2 * useful_alerts * warned_outages).cast("double") / (
        useful_alerts * F.col("outages") + warned_outages * F.col("alerts")
    ).cast("double")
    rank = F.row_number().over(
        Window.partitionBy("id_empresa", "metric").orderBy(
            F.desc("f1"), F.desc("limit_value")
        )
    )
    scored = counts.withColumn("f1", F.when(useful_alerts > 0, f1_score).otherwise(0.0))
    return scored.withColumn("recommended", (rank == 1) & (F.col("f1") > 0))


def alert_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each integer CPU, RAM, disk and latency threshold would have predicted a company's outages."""
    return backtest_thresholds(landed.read_alert_telemetry(spark, data_dir))
