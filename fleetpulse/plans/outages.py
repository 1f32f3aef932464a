"""Outages detected from heartbeat gaps, reported as events, totals, incidents and shared-failure groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns, named_struct
from fleetpulse.functions.times import (
    DAY,
    MILLISECOND,
    MINUTES_PER_DAY,
    as_date,
    time_diff,
    start_of_day,
    shift_time,
)
from fleetpulse.operators.components import with_connected_components
from fleetpulse.operators.heartbeats import detect_outages, compute_uptime_intervals
from fleetpulse.operators.lookups import join_asof
from fleetpulse.operators.ranking import (
    first_per_group,
    top_n_per_group,
    with_running_total,
)
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.operators.spreading import spread_join
from fleetpulse.schemas import COMPANY_ZONE_KEYS, SERIES_KEYS
from fleetpulse.settings import RANKING_SIZE
from fleetpulse.sources import landed
from fleetpulse.workspace import materialize

# Grain of a rollup row, indexed by how many of the company, zone and display keys are aggregated away.
GRAINS = ("display", "zone", "company", "fleet")

TICKET_LOOKBACK_MIN = 60


def with_outage_number(outages: DataFrame) -> DataFrame:
    """Add ``outage_no``, the 1-based row number within each series, ordered by start time."""
    return outages.withColumn(
        "outage_no",
        F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("started_at")),
    )


def compute_series_totals(telemetry: DataFrame) -> DataFrame:
    """Aggregate all-time reading and outage metrics per company, zone and display."""
    downtime = F.col("downtime_min")
    aggs = alias_columns(
        readings=F.sum("readings"),
        outages=F.count_if(downtime > 0),
        downtime_min=F.sum(downtime),
        observed_min=time_diff(F.min("first_minute"), F.max("last_minute")) + 1,
        longest_outage_min=F.max(downtime),
        last_recovered_at=F.max(F.when(downtime > 0, F.col("first_minute"))),
    )
    return compute_uptime_intervals(telemetry).groupBy(*SERIES_KEYS).agg(*aggs)


def roll_up_totals(totals: DataFrame) -> DataFrame:
    """Roll up series totals to zone, company and fleet level, adding availability over the observed time."""
    additive_cols = ("readings", "outages", "downtime_min", "observed_min")
    grain = F.lit(list(GRAINS))[F.bit_count(F.grouping_id())]
    sum_aggs = {name: F.sum(name) for name in additive_cols}
    return (
        totals.rollup(*SERIES_KEYS)
        .agg(
            *alias_columns(
                grain=grain, displays=F.count_distinct("id_display"), **sum_aggs
            )
        )
        .select("grain", *SERIES_KEYS, "displays", *additive_cols)
        .withColumn(
            "availability", 100 * (1 - F.col("downtime_min") / F.col("observed_min"))
        )
    )


def rank_least_reliable(totals: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return each company's top displays by outage count, with mean time between failures and to recovery."""
    sum_aggs = [
        F.sum(name).alias(name) for name in ("readings", "outages", "downtime_min")
    ]
    max_aggs = [
        F.max(name).alias(name) for name in ("longest_outage_min", "last_recovered_at")
    ]
    failing = (
        totals.groupBy("id_empresa", "id_display")
        .agg(*sum_aggs, *max_aggs)
        .filter(F.col("outages") > 0)
    )
    order_by = [F.desc("outages"), F.desc("downtime_min"), "id_display"]
    return top_n_per_group(
        failing, ["id_empresa"], order_by, top_n, "failure_rank"
    ).select(
        "id_empresa",
        "failure_rank",
        "id_display",
        "readings",
        "outages",
        "downtime_min",
        "longest_outage_min",
        (F.col("readings") / F.col("outages")).alias("mtbf_min"),
        (F.col("downtime_min") / F.col("outages")).alias("mean_recovery_min"),
        "last_recovered_at",
    )


def compute_daily_downtime(outages: DataFrame) -> DataFrame:
    """Aggregate downtime per company, zone and date, splitting each outage across the dates it spans."""
    outage_dates = F.sequence(
        as_date("started_at"), as_date(shift_time("ended_at", -1))
    )
    day_start = start_of_day("report_date")
    overlap_min = time_diff(
        F.greatest("started_at", day_start),
        F.least("ended_at", shift_time(day_start, 1, DAY)),
    )
    aggs = alias_columns(
        downtime_min=F.sum("minutes"),
        displays_down=F.count("*"),
        displays_down_all_day=F.count_if(F.col("minutes") == MINUTES_PER_DAY),
        outages_started=F.sum("started"),
    )
    return (
        outages.withColumn("report_date", F.explode(outage_dates))
        .groupBy(*SERIES_KEYS, "report_date")
        .agg(
            *alias_columns(
                minutes=F.sum(overlap_min),
                started=F.count_if(F.col("started_at") >= day_start),
            )
        )
        .groupBy(*COMPANY_ZONE_KEYS, "report_date")
        .agg(*aggs)
    )


def merge_into_incidents(outages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent outages within a zone into incidents.

    Start and end events are pre-aggregated per zone and minute, so the sweep line has at most one row per minute
    regardless of the zone's display count. An incident starts when the number of active outages rises from zero.
    """
    outages = materialize(outages)
    events = F.array(
        named_struct(at="started_at", change=F.lit(1)),
        named_struct(at="ended_at", change=F.lit(-1)),
    )
    deltas = (
        outages.select("id_zona", F.inline(events))
        .groupBy("id_zona", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("report_date", as_date("at"))
    )
    window_args = {"keys": ["id_zona"], "block": "report_date", "order": ["at"]}
    deltas = materialize(
        with_running_total(deltas, "in_progress", F.col("change"), **window_args)
    )
    deltas = with_running_total(
        deltas,
        "incident_no",
        (F.col("in_progress") == F.col("change")).cast("int"),
        **window_args,
    )
    aggs = alias_columns(
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        outages=F.count("*"),
        displays=F.count_distinct("id_display"),
        companies=F.count_distinct("id_empresa"),
        downtime_min=F.sum("downtime_min"),
        peak_outages=F.max("in_progress"),
    )
    return (
        spread_join(
            outages,
            deltas.withColumnRenamed("at", "started_at"),
            ["id_zona", "started_at"],
        )
        .groupBy("id_zona", "incident_no")
        .agg(*aggs)
        .drop("incident_no")
    )


def match_tickets(
    tickets: DataFrame, outages: DataFrame, lookback_min: int = TICKET_LOOKBACK_MIN
) -> DataFrame:
    """As-of join each ticket to the latest outage that started in its zone within the lookback window."""
    candidates = first_per_group(
        outages, ["id_zona", "started_at"], "id_display"
    ).select(
        "id_zona",
        "id_display",
        *alias_columns(outage_started_at="started_at", outage_ended_at="ended_at"),
    )
    valid_tickets = filter_not_null(tickets, "id_zona", "created_at").select(
        "issue_key", "id_zona", "created_at"
    )
    matched = join_asof(
        valid_tickets,
        "created_at",
        candidates,
        "outage_started_at",
        ["id_zona"],
        lookback_min,
    )
    return matched.withColumn(
        "report_delay_min",
        time_diff("outage_started_at", "created_at", MILLISECOND) / 60_000,
    )


def find_failure_groups(outages: DataFrame) -> DataFrame:
    """Group displays into connected components, linking those that went down in the same zone and minute."""
    start_keys = ["id_zona", "started_at"]
    starts = materialize(outages.select("id_display", *start_keys))
    shared_flags = starts.groupBy(*start_keys).agg((F.count("*") > 1).alias("shared"))
    displays = materialize(
        spread_join(
            with_connected_components(starts, "id_display", start_keys),
            shared_flags,
            start_keys,
        )
        .groupBy("id_display", "group_id")
        .agg(*alias_columns(outages=F.count("*"), shared_outages=F.count_if("shared")))
    )
    group_sizes = displays.groupBy("group_id").agg(F.count("*").alias("group_displays"))
    return spread_join(displays, group_sizes, ["group_id"]).select(
        "id_display", "group_id", "group_displays", "outages", "shared_outages"
    )


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed telemetry and detect its outages."""
    return detect_outages(landed.read_telemetry(spark, data_dir))


def outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage with its start, end and downtime."""
    return with_outage_number(load_outages(spark, data_dir))


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time availability at fleet, company, zone and display level."""
    return roll_up_totals(compute_series_totals(landed.read_telemetry(spark, data_dir)))


def least_reliable_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's five least reliable displays, to prioritize service visits."""
    return rank_least_reliable(
        compute_series_totals(landed.read_telemetry(spark, data_dir))
    )


def downtime_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's downtime, attributed to the dates it occurred on rather than the recovery date."""
    return compute_daily_downtime(load_outages(spark, data_dir))


def zone_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's overlapping outages as incidents, to distinguish site-wide failures from isolated faults."""
    return merge_into_incidents(load_outages(spark, data_dir))


def outage_ticket_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage that likely caused each ticket, with the reporting delay."""
    return match_tickets(landed.tickets(spark, data_dir), load_outages(spark, data_dir))


def shared_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of displays that fail together, which may indicate a shared power line or network link."""
    return find_failure_groups(load_outages(spark, data_dir))
