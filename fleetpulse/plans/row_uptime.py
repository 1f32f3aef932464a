"""Simplified operations dashboard, which computes uptime from downtime relative to the number of readings.

Downtime from a long outage can exceed the reading count, so this uptime and its projections may be negative.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import scoring
from fleetpulse.functions.numbers import cast_decimals_to_double, percent
from fleetpulse.operators.charts import chart_rows, daily_chart, outage_chart
from fleetpulse.operators.periods import Activity, delta_from_previous
from fleetpulse.schemas import ZONE_SERIES_KEYS
from fleetpulse.settings import ROW_UPTIME_PERIODS
from fleetpulse.sources import landed

# Risk level labels used by this dashboard.
RISK_LEVELS = ("alto", "medio", "baixo")

# Assumed MTTR in minutes for the current and previous period, since this dashboard does not read tickets.
ASSUMED_REPAIR_MIN = (48, 54)


def build_activity(masks: DataFrame, as_of: datetime | None = None) -> Activity:
    """Build activity keyed by zone and display, so a display that changes company stays in the same series."""
    return Activity(masks, ROW_UPTIME_PERIODS, ZONE_SERIES_KEYS, as_of)


def compute_fleet_period_metrics(
    activity: Activity, repair_min: tuple[float, float] = ASSUMED_REPAIR_MIN
) -> DataFrame:
    """Compute fleet-wide uptime, health and risk per period."""
    metrics = {
        "uptime": scoring.uptime_percent("downtime_min", "readings"),
        "previous_uptime": F.coalesce(
            scoring.uptime_percent("previous_downtime_min", "previous_readings"),
            F.lit(0),
        ),
        "projected_downtime_min": scoring.extrapolate(
            "downtime_min", "previous_downtime_min"
        ),
        "downtime_fraction": F.col("downtime_min") / F.col("readings"),
        "mttr_min": F.lit(repair_min[0]),
        "previous_mttr_min": F.lit(repair_min[1]),
    }
    scores = {
        "health_score": scoring.health_score(
            "uptime", "downtime_fraction", "mttr_min", "outages"
        ),
        "risk_score": scoring.risk_score(
            delta_from_previous("uptime") < 0,
            delta_from_previous("downtime_min") > 0,
            delta_from_previous("mttr_min") > 0,
            "outages",
        ),
    }
    labels = {
        "status": scoring.health_status("health_score"),
        "risk_level": scoring.risk_level("risk_score", levels=RISK_LEVELS),
    }
    return (
        activity.totals().withColumns(metrics).withColumns(scores).withColumns(labels)
    )


def build_uptime_chart(activity: Activity) -> DataFrame:
    """Build the fleet's daily uptime chart for each period, with an unclamped projection."""
    return daily_chart(activity, scoring.uptime_percent("downtime_min", "readings"))


def compute_zone_period_metrics(activity: Activity) -> DataFrame:
    """Compute each zone's outages, share of all displays ever seen and outage trend per period."""
    return (
        activity.totals("id_zona")
        .join(outage_chart(activity, ["id_zona"]), ["period_name", "id_zona"])
        .withColumns(
            {
                "fleet_size": activity.fleet_size(),
                "risk": scoring.recurrence_risk("outages", RISK_LEVELS),
            }
        )
        .withColumn("fleet_share", percent("displays", "fleet_size"))
    )


def row_uptime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simplified dashboard's daily uptime, with four projected points."""
    return cast_decimals_to_double(
        chart_rows(
            build_uptime_chart(
                build_activity(landed.read_reading_masks(spark, data_dir))
            ),
            "uptime",
        )
    )


def zone_recurrence_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simplified dashboard's zone table: recurring outages, fleet share and outage trend."""
    zone_metrics = compute_zone_period_metrics(
        build_activity(landed.read_reading_masks(spark, data_dir))
    ).select(
        "period_name",
        "id_zona",
        "outages",
        "downtime_min",
        "risk",
        "displays",
        "fleet_share",
        "projection",
    )
    return cast_decimals_to_double(zone_metrics)
