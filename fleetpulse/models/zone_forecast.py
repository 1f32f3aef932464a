"""Forecast each zone's availability for the next fortnight, with a prediction interval.

A single zone has too little history to train on, so one regression is fitted across all zones. Each zone's features
are computed at forecast origins throughout its history and labelled with the loss in the following fortnight.
A first fit holds out the latest fortnight, whose errors are used for the prediction interval and the comparison with
the two-point projection. The final forecast comes from a second fit on all the data.

Availability is calculated as in the fortnight report, over the displays seen up to the end of the period.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import scoring
from fleetpulse.functions.columns import null_as_false, alias_columns
from fleetpulse.functions.numbers import clamp, total
from fleetpulse.functions.times import DAY, time_diff, shift_time
from fleetpulse.operators.periods import Activity
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.schemas import ZONE_SERIES_KEYS
from fleetpulse.settings import FORTNIGHT_DAYS
from fleetpulse.sinks.documents import write_report
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize, resolve_output_dir

# Forecast origins are expressed in days before the latest reading.
TODAY, HELD_OUT = 0, FORTNIGHT_DAYS
DAYS_BETWEEN_ORIGINS = 2

# A zone counts as active if it reported within this many days. Active zones are far less predictable.
ACTIVE_DAYS = 3
INTERVAL_COVERAGE = 0.8

FEATURES = (
    "loss",
    "previous_loss",
    "week_loss",
    "active_loss",
    "active",
    "opened_tickets",
    "open_tickets",
)


def build_zone_features(activity: Activity, tickets: DataFrame) -> DataFrame:
    """Build features per zone and origin, labelled with the next fortnight's downtime percentage (``next_loss``)."""
    daily_df = materialize(_aggregate_zone_days(activity))
    max_age = daily_df.agg(F.max("age")).first()[0] or 0
    origin = F.explode(
        F.lit([TODAY, *range(HELD_OUT, max_age + 1, DAYS_BETWEEN_ORIGINS)])
    )
    days_ago = F.col("age") - F.col("origin")
    loss_windows = {
        "loss": (0, FORTNIGHT_DAYS),
        "previous_loss": (FORTNIGHT_DAYS, 2 * FORTNIGHT_DAYS),
        "week_loss": (0, 7),
        "active_loss": (0, ACTIVE_DAYS),
        "next_loss": (-FORTNIGHT_DAYS, 0),
    }
    aggregates = {
        "displays": total("newcomers", days_ago >= 0),
        "active": F.bool_or(days_ago.between(0, ACTIVE_DAYS - 1)),
    }
    for name, (lower, upper) in loss_windows.items():
        capacity = scoring.capacity_minutes(
            total("newcomers", days_ago >= min(lower, 0)), upper - lower
        )
        downtime = total("downtime_min", days_ago.between(lower, upper - 1))
        aggregates[name] = clamp(F.try_divide(100 * downtime, capacity), high=100)
    zones_df = (
        daily_df.withColumn("origin", origin)
        .groupBy("id_zona", "origin")
        .agg(*alias_columns(**aggregates))
        .filter("displays > 0")
    )
    ticket_load_df = _compute_ticket_load(tickets, activity.end, origin)
    return zones_df.join(ticket_load_df, ["id_zona", "origin"], "left").fillna(
        0, ["opened_tickets", "open_tickets"]
    )


def predict_zone_loss(activity: Activity, tickets: DataFrame) -> DataFrame:
    """Return each zone's availability ``forecast`` and two-point ``projection`` for today and the holdout origin."""
    features_df = materialize(build_zone_features(activity, tickets))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features_df)
    predictions_df = _predict_at_origin(features_df, TODAY).union(
        _predict_at_origin(features_df, HELD_OUT)
    )
    output_cols = alias_columns(
        availability=100 - F.col("loss"),
        forecast=100 - clamp("prediction", 0, 100),
        projection=100 - clamp(scoring.extrapolate("loss", "previous_loss"), 0, 100),
        actual=100 - F.col("next_loss"),
    )
    return predictions_df.select(
        "id_zona", "origin", "displays", "active", *output_cols
    )


def with_prediction_intervals(
    predictions_df: DataFrame, coverage: float = INTERVAL_COVERAGE
) -> DataFrame:
    """Return today's forecasts with intervals based on the holdout errors of zones with the same ``active`` flag.

    The interval defaults to 0..100 when there are no such errors.
    """
    error_quantile = F.percentile_approx(
        F.abs(F.col("actual") - F.col("forecast")), coverage
    ).alias("margin")
    # At most two rows: one for active zones and one for inactive zones.
    margins_df = (
        predictions_df.filter(F.col("origin") == HELD_OUT)
        .groupBy("active")
        .agg(error_quantile)
    )
    forecast = F.col("forecast")
    margin = F.coalesce("margin", F.lit(100.0))
    output_cols = {
        "availability": F.col("availability"),
        "forecast_availability": forecast,
        "lower_availability": clamp(forecast - margin, low=0),
        "upper_availability": clamp(forecast + margin, high=100),
        "two_point_projection": F.col("projection"),
    }
    return (
        predictions_df.filter(F.col("origin") == TODAY)
        .join(F.broadcast(margins_df), "active", "left")
        .select(
            "id_zona",
            "displays",
            "active",
            *(F.bround(value, 2).alias(name) for name, value in output_cols.items()),
        )
    )


def backtest(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the MAE and RMSE of the forecast and the projection on the holdout fortnight."""
    metrics = {"zones": F.count("*")}
    for method in ("forecast", "projection"):
        error = F.col(method) - F.col("actual")
        metrics[f"{method}_mae"] = F.avg(F.abs(error))
        metrics[f"{method}_rmse"] = F.sqrt(F.avg(error**2))
    return predictions_df.filter(F.col("origin") == HELD_OUT).agg(
        *alias_columns(**metrics)
    )


def _aggregate_zone_days(activity: Activity) -> DataFrame:
    """Aggregate downtime and the number of first-seen displays (``newcomers``) per zone and ``age`` in whole days."""
    age = time_diff("first_minute", activity.end, DAY)
    by_display_day = activity.stretches.withColumn("age", age).groupBy(
        *ZONE_SERIES_KEYS, "age"
    )
    is_new = F.col("age") == F.max("age").over(Window.partitionBy(*ZONE_SERIES_KEYS))
    downtime = F.sum("downtime_min").alias("downtime_min")
    display_days_df = by_display_day.agg(downtime).withColumn("is_new", is_new)
    return display_days_df.groupBy("id_zona", "age").agg(
        downtime, F.count_if("is_new").alias("newcomers")
    )


def _predict_at_origin(features_df: DataFrame, origin: int) -> DataFrame:
    """Return the zones at ``origin`` with a ``prediction`` from a model trained on fortnights that had ended by then."""
    train_df = features_df.filter(F.col("origin") >= origin + FORTNIGHT_DAYS)
    origin_df = features_df.filter(F.col("origin") == origin)
    if train_df.filter(F.col("next_loss") > 0).isEmpty():
        # With no downtime in the training data, fall back to a naive forecast that repeats the last fortnight.
        return origin_df.withColumn("prediction", F.col("loss"))
    return (
        LinearRegression(labelCol="next_loss", regParam=0.5, solver="normal")
        .fit(train_df)
        .transform(origin_df)
    )


def _compute_ticket_load(tickets: DataFrame, end: Column, origin: Column) -> DataFrame:
    """Return log-scaled counts of tickets opened in the prior fortnight and tickets still open, per zone and origin."""
    origin_ts = shift_time("end", -F.col("origin"), DAY)
    counts = alias_columns(
        opened_tickets=F.log1p(
            F.count_if(
                F.col("created_at") > shift_time(origin_ts, -FORTNIGHT_DAYS, DAY)
            )
        ),
        open_tickets=F.log1p(
            F.count_if(~null_as_false(F.col("resolved_at") <= origin_ts))
        ),
    )
    return (
        filter_not_null(tickets, "id_zona")
        .select("id_zona", "created_at", "resolved_at", end.alias("end"))
        .withColumn("origin", origin)
        .filter(F.col("created_at") <= origin_ts)
        .groupBy("id_zona", "origin")
        .agg(*counts)
    )


def zone_availability_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each zone's availability for the next fortnight, with an 80% prediction interval."""
    activity = Activity(
        landed.read_reading_masks(spark, data_dir), series=ZONE_SERIES_KEYS
    )
    predictions_df = predict_zone_loss(activity, landed.tickets(spark, data_dir))
    output_dir = resolve_output_dir(spark, "zone_forecast", output_dir)
    write_report(
        backtest(predictions_df), f"{output_dir}/reports/model_quality", "zone_forecast"
    )
    return with_prediction_intervals(predictions_df)
