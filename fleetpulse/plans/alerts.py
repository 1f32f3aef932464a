"""Threshold breaches over each display's full history, and the processes that caused them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    any_of,
    null_as_false,
    alias_columns,
    named_struct,
)
from fleetpulse.operators.lookups import join_asof
from fleetpulse.operators.readings import extract_readings, extract_process_samples
from fleetpulse.operators.sequences import (
    readings_to_spans,
    merge_equal_state_spans,
    compute_state_runs,
    with_previous_row,
)
from fleetpulse.schemas import COMPANY_ZONE_KEYS
from fleetpulse.settings import ALERT_THRESHOLDS, AlertThreshold
from fleetpulse.sources import landed

# Maps each alert metric to the column used to rank processes by load.
PROCESS_LOAD_COLUMNS = {"cpu": "uso_cpu", "ram": "memoria"}
PROCESS_LOOKBACK_MIN = 5


def detect_alert_starts(
    readings: DataFrame, thresholds: Sequence[AlertThreshold] = ALERT_THRESHOLDS
) -> DataFrame:
    """Return one row per reading and metric that exceeds its threshold when the display's previous reading did not."""
    start_conditions = {
        threshold: null_as_false(F.col(threshold.column) > threshold.ceiling)
        & ~null_as_false(F.col("previous")[threshold.column] > threshold.ceiling)
        for threshold in thresholds
    }
    metric_structs = [
        named_struct(
            metric=F.lit(threshold.metric), metric_value=threshold.column, rose=is_start
        )
        for threshold, is_start in start_conditions.items()
    ]
    return (
        with_previous_row(
            readings,
            ["id_display"],
            [threshold.column for threshold in thresholds],
            where=any_of(start_conditions.values()),
        )
        .select(
            "id_display",
            "minute_ts",
            *COMPANY_ZONE_KEYS,
            F.inline(F.array(*metric_structs)),
        )
        .filter("rose")
        .drop("rose")
    )


def compute_alert_episodes(
    readings: DataFrame, thresholds: Sequence[AlertThreshold] = ALERT_THRESHOLDS
) -> DataFrame:
    """Return each maximal run of a display's readings above a threshold, and the time it cleared.

    Consecutive readings where no metric crosses its threshold are merged first, so only those spans are exploded per metric.
    """
    breach_flags = {
        f"{threshold.metric}_above": null_as_false(
            F.col(threshold.column) > threshold.ceiling
        )
        for threshold in thresholds
    }
    initial_placement = {
        name: F.min_by(name, "first_minute") for name in COMPANY_ZONE_KEYS
    }
    peaks = {threshold.column: F.max(threshold.column) for threshold in thresholds}
    display_day_keys = ["id_display", "report_date"]
    spans = merge_equal_state_spans(
        readings_to_spans(readings).withColumns(breach_flags),
        display_day_keys,
        list(breach_flags),
        **initial_placement,
        **peaks,
    )
    metric_structs = [
        named_struct(metric=F.lit(threshold.metric), above=name, peak=threshold.column)
        for threshold, name in zip(thresholds, breach_flags)
    ]
    metric_spans = spans.select("*", F.inline(F.array(*metric_structs)))
    metric_window = Window.partitionBy("id_display", "metric").orderBy("first_minute")
    return (
        compute_state_runs(
            metric_spans,
            ["id_display", "metric"],
            ["above"],
            **initial_placement,
            peak=F.max("peak"),
        )
        .withColumns(
            {
                "started_at": F.col("first_minute"),
                "cleared_at": F.lead("first_minute").over(metric_window),
            }
        )
        .filter("above")
        .select(
            "id_display",
            "metric",
            "started_at",
            *COMPANY_ZONE_KEYS,
            "last_minute",
            "cleared_at",
            "readings",
            "peak",
        )
    )


def match_top_process_to_alerts(
    telemetry: DataFrame,
    processes: DataFrame,
    thresholds: Sequence[AlertThreshold] = ALERT_THRESHOLDS,
    lookback_min: int = PROCESS_LOOKBACK_MIN,
) -> DataFrame:
    """Join each CPU and RAM alert to the top process in the display's latest process list within ``lookback_min``."""
    load_thresholds = [
        threshold
        for threshold in thresholds
        if threshold.metric in PROCESS_LOAD_COLUMNS
    ]
    alert_starts = detect_alert_starts(
        extract_readings(telemetry), load_thresholds
    ).select("id_display", "metric", F.col("minute_ts").alias("started_at"))
    process_struct = F.struct("pid", "nome", "uso_cpu", "memoria")
    top_process_structs = [
        named_struct(
            metric=F.lit(metric),
            process=F.max_by(process_struct, F.struct(load_column, -F.col("pid"))),
        )
        for metric, load_column in PROCESS_LOAD_COLUMNS.items()
    ]
    top_processes = (
        extract_process_samples(processes)
        .groupBy("id_display", *alias_columns(list_minute="minute_ts"))
        .agg(F.array(*top_process_structs).alias("picks"))
        .select("id_display", "list_minute", F.inline("picks"))
        .select("id_display", "metric", "list_minute", "process.*")
    )
    return join_asof(
        alert_starts,
        "started_at",
        top_processes,
        "list_minute",
        ["id_display", "metric"],
        lookback_min,
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every threshold breach with its start time, duration and peak value."""
    return compute_alert_episodes(
        extract_readings(landed.read_telemetry(spark, data_dir))
    )


def alert_top_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process with the highest load on the display at the start of each CPU or RAM alert."""
    return match_top_process_to_alerts(
        landed.read_telemetry(spark, data_dir),
        landed.read_processes(spark, data_dir, required=()),
    )
