"""Shared helpers for binary classifiers: a fallback for single-class training data, and evaluation reports."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.numbers import total
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.sinks.documents import write_report
from fleetpulse.workspace import materialize

log = logging.getLogger(__name__)

# Risk scores are binned into this many buckets to bound the size of the table used for the ROC curve.
RISK_BUCKETS = 10_000


def get_single_class_risk(train_df: DataFrame, weight: Column) -> Column | None:
    """Return the smoothed base rate if ``label`` is missing a class and no model can be trained, else ``None``."""
    num_rows, num_positives = train_df.agg(
        total(weight), total(weight * F.col("label"))
    ).first()
    if 0 < num_positives < num_rows:
        return None
    log.warning(
        "The %d training rows lack one of the outcomes; scoring with the base rate.",
        num_rows,
    )
    return F.lit((num_positives + 1) / (num_rows + 2))


def evaluate_predictions(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the class counts, ROC AUC and Brier score, ignoring rows with a null label."""
    is_positive = F.col(label_col)
    buckets_df = (
        filter_not_null(scored_df, label_col)
        .groupBy(F.floor(F.col("risk") * RISK_BUCKETS).alias("step"))
        .agg(
            *alias_columns(
                positives=F.count_if(is_positive), negatives=F.count_if(~is_positive)
            ),
            F.sum((F.col("risk") - is_positive.cast("int")) ** 2).alias(
                "squared_error"
            ),
        )
    )
    # A positive ranks above the negatives in lower buckets; ties within its own bucket count as half.
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    metrics = alias_columns(
        positives=total("positives"),
        negatives=total("negatives"),
        area_under_roc=F.try_divide(
            F.sum(F.col("positives") * F.col("outranked")), num_pairs
        ),
        brier_score=F.sum("squared_error") / (F.sum("positives") + F.sum("negatives")),
    )
    return buckets_df.withColumn("outranked", negatives_below).agg(*metrics)


def write_evaluation_report(
    scored_df: DataFrame, label_col: str, output_dir: str, report_name: str
) -> DataFrame:
    """Write the evaluation metrics of ``scored_df`` as a report, and return the materialised scored rows."""
    scored_df = materialize(scored_df)
    write_report(
        evaluate_predictions(scored_df, label_col),
        f"{output_dir}/reports/model_quality",
        report_name,
    )
    return scored_df
