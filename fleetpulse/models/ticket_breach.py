"""Predict whether a ticket will breach its SLA, using only the information available when it is opened."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import DAY, as_date, shift_time
from fleetpulse.models.classifier import get_single_class_risk, write_evaluation_report
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.settings import DEFAULT_SLA_MIN, HOLDOUT_DAYS
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize, resolve_output_dir

TERM_BUCKETS = 2**14
SHIFT_HOURS = 6


def extract_terms() -> Column:
    """Return a ticket's summary tokens, plus terms for its priority, opening shift and weekend flag."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("summary", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    categorical_terms = F.array(
        F.concat_ws("=", F.lit("priority"), "priority"),
        F.concat_ws("=", F.lit("shift"), F.floor(F.hour("created_at") / SHIFT_HOURS)),
        F.concat_ws("=", F.lit("weekend"), F.weekday(as_date("created_at")) >= 5),
    )
    return F.concat(tokens, categorical_terms)


def score_holdout(
    tickets: DataFrame, sla_min: int = DEFAULT_SLA_MIN, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on the tickets resolved before the last ``holdout_days`` and score those opened since."""
    is_breached = F.col("resolved_at") > shift_time("created_at", sla_min)
    terms_df = filter_not_null(tickets, "created_at").select(
        "issue_key",
        "created_at",
        "resolved_at",
        is_breached.alias("breached"),
        extract_terms().alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    )
    features_df = hashing_tf.transform(materialize(terms_df))
    cutoff = shift_time(
        features_df.agg(F.max("created_at")).scalar(), -holdout_days, DAY
    )
    resolved_df = features_df.filter(
        (F.col("created_at") < cutoff) & (F.col("resolved_at") < cutoff)
    )
    train_df = resolved_df.withColumn("label", F.col("breached").cast("int"))
    holdout_df = features_df.filter(F.col("created_at") >= cutoff)
    if (risk := get_single_class_risk(train_df, F.lit(1))) is None:
        # Without standardisation, regularisation penalises rare words the most; these are mostly site names.
        estimator = LogisticRegression(
            regParam=0.005, standardization=False, maxIter=30, tol=1e-4
        )
        holdout_df = estimator.fit(train_df).transform(holdout_df)
        risk = vector_to_array("probability")[1]
    return holdout_df.select("issue_key", "breached", risk.alias("risk"))


def ticket_breach_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the risk of an SLA breach for each ticket opened in the last fortnight."""
    scored_df = score_holdout(landed.tickets(spark, data_dir))
    return write_evaluation_report(
        scored_df,
        "breached",
        resolve_output_dir(spark, "ticket_breach", output_dir),
        "ticket_breach",
    )
