"""Predict whether a display will go offline within minutes, based on its network and temperature trends.

Each feature is discretised into a few buckets. Readings with the same features and label are aggregated, and the
regression uses the counts as weights. Every reading contributes, but the iteration cost does not grow with the fleet.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import null_as_false, alias_columns
from fleetpulse.functions.times import DAY, as_date, time_diff, shift_time
from fleetpulse.models.classifier import get_single_class_risk, write_evaluation_report
from fleetpulse.operators.heartbeats import intervals_to_outages, build_reading_masks
from fleetpulse.operators.periods import Activity
from fleetpulse.operators.readings import extract_readings
from fleetpulse.operators.sequences import daily_window
from fleetpulse.settings import HOLDOUT_DAYS, LOST_PING_SENTINEL
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize, resolve_output_dir

WARNING_MINUTES = 5

# Default lag for trend features, in readings.
TREND_READINGS = 8


def build_risk_features() -> dict[str, Column]:
    """Build the bucketed features, using only the current reading and the display's earlier readings that day."""
    log_latency = F.log1p(F.when(F.col("latencia") >= 0, F.col("latencia")))
    temperature_ratio = F.try_divide("temperatura_atual", "temperatura_alta")
    return {
        "slow_link": _bucketize(log_latency, 0.5, 14),
        "slowing_link": _bucketize(_lag_diff(log_latency), 0.5, 5),
        "lost_ping": null_as_false(F.col("latencia") == LOST_PING_SENTINEL).cast("int"),
        "input_errors": _bucketize(_lag_diff(F.col("errin").cast("double"), 1), 1, 2),
        "stalled_connections": _bucketize(F.log1p("conn_syn_sent"), 0.5, 6),
        "falling_connections": _bucketize(
            -_lag_diff(F.log1p("conn_established")), 0.2, 5
        ),
        "heat": _bucketize(temperature_ratio - 0.8, 0.05, 8),
        "rising_heat": _bucketize(_lag_diff(temperature_ratio), 0.04, 8),
        "rising_load": _bucketize(_lag_diff(F.col("cpu_percentual"), 3), 15, 3),
    }


def build_examples(
    readings: DataFrame, outages: DataFrame, warning_min: int = WARNING_MINUTES
) -> DataFrame:
    """Return each reading's features and, if an outage starts within ``warning_min``, its end time as ``known_at``."""
    join_keys = ["id_display", "report_date"]
    warning_dates = F.sequence(
        as_date(shift_time("started_at", -warning_min)),
        as_date(shift_time("started_at", -1)),
    )
    # Join on display and date to reuse the partitioning from the feature windows.
    daily_outages = (
        outages.withColumn("report_date", F.explode(warning_dates))
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("started_at", "ended_at")).alias("outages"))
    )
    upcoming_outages = F.filter(
        "outages",
        lambda outage: time_diff("minute_ts", outage["started_at"]).between(
            1, warning_min
        ),
    )
    return (
        readings.select(
            *join_keys, "minute_ts", *alias_columns(**build_risk_features())
        )
        .join(daily_outages, join_keys, "left")
        .withColumn("known_at", F.array_min(upcoming_outages["ended_at"]))
        .drop("report_date", "outages")
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on the features and ``label``, and return the predicted risk as a column expression."""
    feature_cols = list(build_risk_features())
    counts_df = materialize(
        train_df.groupBy(*feature_cols, "label").agg(F.count("*").alias("weight"))
    )
    if (base_rate := get_single_class_risk(counts_df, F.col("weight"))) is not None:
        return base_rate
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(counts_df)
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-3
    ).fit(features_df)
    log_odds = sum(
        (
            F.col(name) * float(coef)
            for name, coef in zip(feature_cols, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))


def score_holdout(telemetry: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Train on the readings before the last ``holdout_days`` and score the rest.

    An outage is only observed once its display reports again, so training ignores outages that end after the cutoff.
    """
    activity = Activity(build_reading_masks(telemetry))
    examples_df = materialize(
        build_examples(
            extract_readings(telemetry), intervals_to_outages(activity.stretches)
        )
    )
    cutoff = shift_time(activity.end, -holdout_days, DAY)
    risk = fit_risk_model(
        examples_df.filter(F.col("minute_ts") < cutoff).withColumn(
            "label", null_as_false(F.col("known_at") < cutoff).cast("int")
        )
    )
    output_cols = alias_columns(outage_soon=F.col("known_at").isNotNull(), risk=risk)
    return examples_df.filter(F.col("minute_ts") >= cutoff).select(
        "id_display", "minute_ts", *output_cols
    )


def _lag_diff(value: Column, offset: int = TREND_READINGS) -> Column:
    return value - F.lag(value, offset).over(daily_window("id_display"))


def _bucketize(value: Column, bucket_width: float, max_bucket: int) -> Column:
    """Round ``value`` to a bucket index from 0 to ``max_bucket``. Nulls map to 0."""
    return F.least(
        F.greatest(F.rint(value / bucket_width), F.lit(0)), F.lit(max_bucket)
    ).cast("int")


def outage_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the risk of an outage within five minutes for each reading in the last fortnight."""
    scored_df = score_holdout(landed.read_telemetry(spark, data_dir))
    return write_evaluation_report(
        scored_df,
        "outage_soon",
        resolve_output_dir(spark, "outage_risk", output_dir),
        "outage_risk",
    )
