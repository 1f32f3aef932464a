"""Detect readings that are anomalous for their display, even when they are below the fixed alert thresholds.

A display's baseline is the median of each measure per calendar month, with separate lower and upper spreads. The
spreads are estimated from tail quantiles, so peak hours, daily temperature cycles and long-tail latency count as
normal. A reading's score is its largest deviation from the median across measures, in standard deviations.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    any_of,
    null_as_false,
    alias_columns,
    named_struct,
)
from fleetpulse.operators.readings import filter_not_null, extract_readings
from fleetpulse.schemas import COMPANY_ZONE_KEYS
from fleetpulse.settings import ALERT_THRESHOLDS, AlertThreshold
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize

# Minimum standard deviation for each monitored measure, so that a very stable display is not flagged
# for a negligible change. Latency varies multiplicatively, so it is scored on a log scale.
NOISE_FLOORS = {
    "cpu_percentual": 2.0,
    "ram_percentual": 2.0,
    "temperatura_atual": 1.5,
    "latencia": 0.2,
}
LOG_SCALE_MEASURES = {"latencia"}

ANOMALY_SCORE_THRESHOLD = 5.0
MIN_BASELINE_READINGS = 30

# Fraction of values in each tail, beyond the quantile used to estimate the spread on that side.
TAIL_FRACTION = 0.05
_QUANTILE_ACCURACY = 1_000


def compute_baselines(
    readings: DataFrame, min_readings: int = MIN_BASELINE_READINGS
) -> DataFrame:
    """Compute the lower, median and upper ``<measure>_quantiles`` per display and ``month``.

    A month with fewer than ``min_readings`` values falls back to the display's full history. If that also has too
    few, it falls back to the fleet-wide quantiles.
    """
    aggregates = {}
    for measure in NOISE_FLOORS:
        quantiles = F.percentile_approx(
            _null_if_negative(measure),
            [TAIL_FRACTION, 0.5, 1 - TAIL_FRACTION],
            _QUANTILE_ACCURACY,
        )
        has_enough_data = (F.count(_null_if_negative(measure)) >= min_readings) | (
            F.grouping("id_display") == 1
        )
        aggregates[f"{measure}_quantiles"] = F.when(has_enough_data, quantiles)
    rollup_df = materialize(
        readings.rollup("id_display", "month").agg(*alias_columns(**aggregates))
    )
    display_window = Window.partitionBy("id_display").orderBy(
        F.asc_nulls_first("month")
    )
    fleet_baseline = (
        rollup_df.filter(F.col("id_display").isNull())
        .select(F.struct(*aggregates))
        .scalar()
    )
    baseline_cols = {
        name: F.coalesce(name, F.first(name).over(display_window), F.col("fleet")[name])
        for name in aggregates
    }
    return filter_not_null(
        rollup_df.withColumn("fleet", fleet_baseline).withColumns(baseline_cols),
        "month",
    ).drop("fleet")


def score(
    readings: DataFrame,
    threshold: float = ANOMALY_SCORE_THRESHOLD,
    alert_thresholds: Sequence[AlertThreshold] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Score each reading by its most anomalous measure, and flag anomalies that the alert thresholds would miss.

    The score and measure are null only when a reading has no valid values.
    """
    max_deviation = F.greatest(
        *(
            _deviation(measure, noise_floor)
            for measure, noise_floor in NOISE_FLOORS.items()
        )
    )
    is_anomaly = null_as_false(F.col("anomaly_score") >= threshold)
    triggers_alert = any_of(
        (F.col("measure") == alert.column) & (F.col("observed") > alert.ceiling)
        for alert in alert_thresholds
    )
    key_cols = ["id_display", "minute_ts", *COMPANY_ZONE_KEYS]
    monthly_df = readings.select(
        *key_cols, *NOISE_FLOORS, F.trunc("report_date", "month").alias("month")
    )
    monthly_df = materialize(monthly_df.repartition("id_display", "month"))
    return (
        monthly_df.join(compute_baselines(monthly_df), ["id_display", "month"])
        .select(*key_cols, F.inline(F.array(max_deviation)))
        .select(
            "*",
            *alias_columns(
                is_anomaly=is_anomaly,
                missed_by_limits=is_anomaly & ~null_as_false(triggers_alert),
            ),
        )
    )


def _null_if_negative(measure: str) -> Column:
    """Replace negative values, which indicate a failed measurement, with null."""
    return F.when(F.col(measure) >= 0, F.col(measure))


def _deviation(measure: str, noise_floor: float) -> Column:
    quantiles = F.col(f"{measure}_quantiles")
    raw_values = [_null_if_negative(measure), *(quantiles[index] for index in range(3))]
    value, low, median, high = (
        map(F.log1p, raw_values) if measure in LOG_SCALE_MEASURES else raw_values
    )
    stddev = F.when(value > median, high - median).otherwise(
        median - low
    ) / NormalDist().inv_cdf(1 - TAIL_FRACTION)
    z_score = F.abs(value - median) / F.greatest(stddev, F.lit(noise_floor))
    deviation = named_struct(
        anomaly_score=z_score,
        measure=F.lit(measure),
        observed=measure,
        typical=quantiles[1],
    )
    return F.when(z_score.isNotNull(), deviation)


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading's load, temperature and latency against its display's baseline."""
    return score(extract_readings(landed.read_telemetry(spark, data_dir)))
