"""SLA compliance of each company against its service contracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import scoring
from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.numbers import (
    cast_decimals_to_double,
    to_decimal,
    decimal_divide,
)
from fleetpulse.operators.lookups import with_service_terms
from fleetpulse.operators.periods import Activity
from fleetpulse.plans import uptime
from fleetpulse.sources import landed


def get_daily_service_terms(telemetry: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each company's service terms for every date on which it reported."""
    return with_service_terms(
        telemetry.select("id_empresa", "report_date").distinct(), contracts
    )


def compute_monthly_compliance(
    company_days: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Summarize, per company and month, the days on which uptime missed the goal in effect."""
    month_keys = ["id_empresa", "month_start"]
    daily_compliance = with_service_terms(
        company_days.select("id_empresa", "report_date", "uptime"), contracts
    ).withColumns(
        {
            "month_start": F.trunc("report_date", "month"),
            "missed": F.col("uptime") < to_decimal("goal"),
        }
    )
    # Gaps and islands: the date minus the running count of misses is constant across consecutive missed dates.
    streak_id = F.unix_date("report_date") - F.count_if("missed").over(
        Window.partitionBy(*month_keys).orderBy("report_date")
    )
    aggregates = alias_columns(
        reported_days=F.count("*"),
        missed_days=F.count_if("missed"),
        mean_uptime=decimal_divide(F.sum("uptime"), F.count("*")),
        worst_date=F.min_by("report_date", F.struct("uptime", "report_date")),
        longest_miss_days=F.max("streak_days"),
    )
    return (
        daily_compliance.withColumn("streak", streak_id)
        .withColumn(
            "streak_days",
            F.count_if("missed").over(Window.partitionBy(*month_keys, "streak")),
        )
        .groupBy(*month_keys)
        .agg(*aggregates)
    )


def forecast_sla_breach(activity: Activity, contracts: DataFrame) -> DataFrame:
    """Compute each company's downtime budget per period and the days until it is exhausted."""
    display_counts = activity.stretches.groupBy("id_empresa").agg(
        F.count_distinct("id_display").alias("displays")
    )
    company_terms = with_service_terms(display_counts, contracts, at=activity.end)
    downtime_budget = scoring.allowed_downtime(
        "goal", scoring.capacity_minutes("displays", F.col("days"))
    )
    forecast_columns = alias_columns(
        allowed_min=downtime_budget,
        days_to_breach=scoring.days_to_breach("downtime_min", downtime_budget, "days"),
    )
    return (
        activity.totals("id_empresa")
        .select("period_name", "days", "id_empresa", "downtime_min")
        .join(company_terms, "id_empresa")
        .select(
            "period_name",
            "id_empresa",
            "displays",
            "goal",
            "downtime_min",
            *forecast_columns
        )
    )


def active_contract_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability goal and repair time in effect for each company on each day it reported."""
    return get_daily_service_terms(
        landed.read_telemetry(spark, data_dir), landed.read_contracts(spark, data_dir)
    )


def contract_compliance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly summary of the days on which it missed its availability goal."""
    daily_uptime = uptime.company_days(
        uptime.zone_days(uptime.landed_hours(spark, data_dir))
    )
    return cast_decimals_to_double(
        compute_monthly_compliance(daily_uptime, landed.read_contracts(spark, data_dir))
    )


def company_breach_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's downtime budget usage and the days remaining until an SLA breach."""
    return cast_decimals_to_double(
        forecast_sla_breach(
            Activity(landed.read_reading_masks(spark, data_dir)),
            landed.read_contracts(spark, data_dir),
        )
    )
