"""Lookup joins against the display registry, zone names and service contracts, plus an as-of join.

All three tables grow with the fleet, so none has a broadcast hint. Spark broadcasts a side if its measured
size allows it, and otherwise shuffles and splits skewed keys adaptively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import labels
from fleetpulse.functions.columns import (
    alias_columns,
    collect_ordered_list,
    named_struct,
)
from fleetpulse.functions.numbers import finite
from fleetpulse.functions.times import HOUR, start_of_day, shift_time, since_epoch
from fleetpulse.operators.readings import filter_not_null
from fleetpulse.operators.spreading import spread_join
from fleetpulse.settings import DEFAULT_GOAL, DEFAULT_SLA_MIN, FLEET_GOAL_COMPANY
from fleetpulse.workspace import materialize


def with_zone_name(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_name``: the registered name, or ``Zona <id>`` for a zone without one."""
    names_df = zones.select("id_zona", F.col("nome").alias("zone_name"))
    zone_name = F.coalesce("zone_name", labels.zone("id_zona"))
    return spread_join(df, names_df, ["id_zona"], "left").withColumn(
        "zone_name", zone_name
    )


def get_mac_owners(displays: DataFrame) -> DataFrame:
    """Map each registered ``mac`` to its lowest ``id_display`` with a non-null company, and to that company."""
    return (
        filter_not_null(displays, "mac_addres", "fk_empresa")
        .groupBy(F.col("mac_addres").alias("mac"))
        .agg(
            *alias_columns(
                id_display=F.min("id_display"),
                id_empresa=F.min_by("fk_empresa", "id_display"),
            )
        )
    )


def get_company_macs(displays: DataFrame) -> DataFrame:
    """Return the distinct ``id_empresa`` and ``mac`` pairs in the registry."""
    pairs_df = filter_not_null(displays, "mac_addres", "fk_empresa").select(
        *alias_columns(id_empresa="fk_empresa", mac="mac_addres")
    )
    return pairs_df.distinct()


def with_service_terms(
    df: DataFrame, contracts: DataFrame, at: Column | None = None
) -> DataFrame:
    """Add the service terms in effect for each row's company as of ``at``, by default noon on its report date.

    ``at`` must have at most one value per date. Of the ``active_contracts``, the most recently revised provides
    ``id_contrato``, ``goal`` and ``sla_min``. Contracts are deduplicated to that record before the join.
    """
    df = materialize(
        df.withColumn(
            "_at",
            shift_time(start_of_day("report_date"), 12, HOUR) if at is None else at,
        )
    )
    covered_timestamps = F.filter(
        "_moments",
        lambda ts: ts.between(F.col("periodo_inicial"), F.col("periodo_final")),
    )
    terms = named_struct(
        id_contrato="id_contrato", goal="meta_disponibilidade", sla_min="sla"
    )
    latest_terms_df = (
        contracts.withColumn("_moments", df.agg(F.collect_set("_at")).scalar())
        .withColumn("_at", F.explode(covered_timestamps))
        .groupBy(F.col("fk_empresa").alias("id_empresa"), "_at")
        .agg(
            *alias_columns(
                active_contracts=F.count("*"),
                terms=F.max_by(terms, F.struct("ultima_referencia", "id_contrato")),
            )
        )
        .select("id_empresa", "_at", "active_contracts", "terms.*")
    )
    return (
        spread_join(df, latest_terms_df, ["id_empresa", "_at"], "left")
        .fillna({"active_contracts": 0, "sla_min": DEFAULT_SLA_MIN})
        .withColumn("goal", _goal_or_default(F.col("goal")))
        .drop("_at")
    )


def get_fleet_goal(
    contracts: DataFrame, company_id: int = FLEET_GOAL_COMPANY
) -> Column:
    """Return the availability goal for the fleet-wide dashboard, taken from the company's first service contract."""
    first_goal = F.min_by("meta_disponibilidade", "id_contrato")
    return (
        contracts.filter(F.col("fk_empresa") == company_id)
        .agg(_goal_or_default(first_goal))
        .scalar()
    )


def join_asof(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    keys: Sequence[str],
    lookback_min: int,
) -> DataFrame:
    """Join each row to the latest event with matching keys, at or up to ``lookback_min`` before ``time_col``.

    The event columns are null if there is no match. ``events`` must have at most one row per key and minute. Time
    is divided into buckets the size of the lookback, and each bucket collects its own events and those of the
    previous one. Each row therefore joins to a single short array, even for a hot key.
    """
    bucket_size_min = max(lookback_min, 1)
    value_cols = [name for name in events.columns if name not in keys]
    event_bucket = F.floor(since_epoch(event_time_col) / bucket_size_min)
    buckets_df = (
        events.withColumn("_slot", F.explode(F.array(event_bucket, event_bucket + 1)))
        .groupBy(*keys, "_slot")
        .agg(
            collect_ordered_list(F.struct(*value_cols), event_time_col).alias("_events")
        )
    )
    events_in_window = F.filter(
        "_events",
        lambda event: event[event_time_col].between(
            shift_time(time_col, -lookback_min), F.col(time_col)
        ),
    )
    return (
        df.withColumn("_slot", F.floor(since_epoch(time_col) / bucket_size_min))
        .transform(spread_join, buckets_df, [*keys, "_slot"], "left")
        .withColumn("_match", F.try_element_at(events_in_window, F.lit(-1)))
        .select(*df.columns, "_match.*")
    )


def _goal_or_default(goal: Column) -> Column:
    return F.coalesce(finite(goal), F.lit(DEFAULT_GOAL))
