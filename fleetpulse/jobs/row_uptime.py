"""Publish the simplified operations dashboard, with one report per period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import labels, scoring
from fleetpulse.functions.columns import alias_columns, named_struct
from fleetpulse.functions.numbers import cast_decimals_to_double
from fleetpulse.operators.periods import join_period_metrics
from fleetpulse.plans import row_uptime
from fleetpulse.sinks.documents import Report
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize, resolve_output_dir, run_concurrently

REPORT = Report("row_uptime_report", "reports/row_uptime/{period_name}.json", "kpis")

METRIC_COLUMNS = (
    "readings",
    "outages",
    "downtime_min",
    "previous_downtime_min",
    "uptime",
    "previous_uptime",
    "projected_downtime_min",
    "health_score",
    "status",
    "risk_score",
    "risk_level",
)

# This dashboard shows fixed targets, regardless of the service contracts.
UPTIME_TARGET = 99
REPAIR_TARGET_MIN = 35

# Number of most recent daily values shown on the health card.
TREND_POINTS = 4


def publish(
    masks_df: DataFrame,
    output_dir: str,
    as_of: datetime | None = None,
    repair_min: tuple[float, float] = row_uptime.ASSUMED_REPAIR_MIN,
) -> DataFrame:
    """Overwrite the report for each period and return the summary metrics."""
    activity = row_uptime.build_activity(masks_df, as_of)
    periods_df = join_period_metrics(
        row_uptime.compute_fleet_period_metrics(activity, repair_min),
        row_uptime.build_uptime_chart(activity),
    )
    periods_df, zones_df = run_concurrently(
        masks_df.sparkSession,
        lambda: materialize(periods_df),
        lambda: materialize(row_uptime.compute_zone_period_metrics(activity)),
    )
    zones_section = REPORT.top.list("zonas").holding(
        zones_df, _build_zone_entry(), "id_zona"
    )
    REPORT.publish(
        [
            REPORT.top.holding(periods_df, F.struct(*_build_period_fields())),
            zones_section,
        ],
        output_dir,
    )
    return cast_decimals_to_double(periods_df.select("period_name", *METRIC_COLUMNS))


def _build_zone_entry() -> Column:
    """Build a zone struct with the JSON keys that the simplified dashboard expects."""
    return named_struct(
        zona=labels.zone("id_zona"),
        risco="risk",
        reincidencias="outages",
        downtime_minutos="downtime_min",
        displays=named_struct(
            afetados="displays", total="fleet_size", percentual="fleet_share"
        ),
        tendencia=named_struct(real="daily_outages", projecao="projection"),
    )


def _build_period_fields() -> list[Column]:
    """Build a period's fields with the JSON keys that the simplified dashboard expects."""
    latest_values = F.reverse(F.slice(F.reverse("values"), 1, TREND_POINTS))
    allowed_downtime = scoring.allowed_downtime(F.lit(UPTIME_TARGET), "readings")
    days_to_breach = scoring.days_to_breach("downtime_min", allowed_downtime, "days")
    kpis = named_struct(
        saude_operacional=named_struct(
            nota="health_score", status="status", tendencia=latest_values
        ),
        uptime=named_struct(
            atual="uptime", meta=F.lit(UPTIME_TARGET), anterior="previous_uptime"
        ),
        downtime=named_struct(
            atual_minutos="downtime_min",
            anterior_minutos="previous_downtime_min",
            projecao_minutos="projected_downtime_min",
        ),
        mttr=named_struct(
            atual="mttr_min",
            anterior="previous_mttr_min",
            meta=F.lit(REPAIR_TARGET_MIN),
        ),
        risco_operacional=named_struct(
            nivel="risk_level",
            score="risk_score",
            dias_para_violacao_sla=days_to_breach,
        ),
    )
    chart = named_struct(labels="dates", real="values", projecao="projection")
    return alias_columns(periodo="period_name", kpis=kpis, disponibilidade=chart)


def row_uptime_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the simplified dashboard and return uptime, health and risk per period."""
    return publish(
        landed.read_reading_masks(spark, data_dir),
        resolve_output_dir(spark, "row_uptime", output_dir),
    )
