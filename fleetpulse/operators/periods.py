"""Trailing reporting periods and the preceding periods of equal length used for comparison."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import alias_columns, named_struct
from fleetpulse.functions.numbers import total
from fleetpulse.functions.times import MINUTES_PER_DAY, time_diff, timestamp_literal
from fleetpulse.operators.heartbeats import (
    truncate_masks,
    masks_to_intervals,
    with_downtime,
)
from fleetpulse.schemas import SERIES_KEYS
from fleetpulse.settings import OPERATIONS_PERIODS, OUTAGE_TOLERANCE_MIN
from fleetpulse.workspace import materialize

CURRENT, PREVIOUS = "current", "previous"
PERIOD_COLUMNS = ("period_name", "days")


def explode_period_sides(
    periods: Mapping[str, int], sides: Sequence[str] = (CURRENT, PREVIOUS)
) -> Column:
    """Return a generator column that emits ``period_name``, ``days`` and ``side`` for each period and side."""
    period_structs = [
        named_struct(period_name=F.lit(name), days=F.lit(days), side=F.lit(side))
        for name, days in periods.items()
        for side in sides
    ]
    return F.inline(F.array(*period_structs))


def join_period_metrics(
    df: DataFrame, period_metrics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``period_metrics``, which has one row per ``period_name`` and is therefore small enough to broadcast."""
    return df.join(F.broadcast(period_metrics), "period_name", how)


def delta_from_previous(name: str) -> Column:
    """Return the difference between a metric and its ``previous_`` counterpart."""
    return F.col(name) - F.col(f"previous_{name}")


class Activity:
    """Uptime intervals of each series, built from hourly reading bitmasks and aggregated by period.

    Periods end at ``as_of``, which defaults to the fleet's latest reading. The current period includes both
    bounds; the previous period ends just before the current one starts.
    """

    def __init__(
        self,
        masks: DataFrame,
        periods: Mapping[str, int] = OPERATIONS_PERIODS,
        series: Sequence[str] = SERIES_KEYS,
        as_of: datetime | None = None,
        tolerance_min: int = OUTAGE_TOLERANCE_MIN,
    ):
        cutoff = (
            None
            if as_of is None
            else timestamp_literal(as_of.replace(second=0, microsecond=0))
        )
        if cutoff is not None:
            masks = truncate_masks(masks, cutoff)
        self.periods = periods
        self.stretches = materialize(
            with_downtime(masks_to_intervals(masks), series, tolerance_min)
        )
        self.end = (
            self.stretches.agg(F.max("last_minute")).scalar()
            if cutoff is None
            else cutoff
        )

    def fleet_size(self) -> Column:
        """Return the number of distinct displays over the full history."""
        return self.stretches.agg(F.count_distinct("id_display")).scalar()

    def slices(self, sides: Sequence[str] = (CURRENT, PREVIOUS)) -> DataFrame:
        """Clip intervals to each period side. An outage is fully attributed to the side containing its reading."""
        period_minutes = F.col("days") * MINUTES_PER_DAY
        is_current = F.col("side") == CURRENT
        min_age = F.when(is_current, 0).otherwise(period_minutes + 1)
        max_age = F.when(is_current, period_minutes).otherwise(period_minutes * 2)
        first_age = F.col("_age")
        last_age = first_age - F.col("readings") + 1
        clipped_columns = {
            "readings": F.least(first_age, max_age) - F.greatest(last_age, min_age) + 1,
            "downtime_min": F.when(
                first_age <= max_age, F.col("downtime_min")
            ).otherwise(0),
        }
        return (
            self.stretches.withColumn("_age", time_diff("first_minute", self.end))
            .select("*", explode_period_sides(self.periods, sides))
            .withColumns(clipped_columns)
            .filter(F.col("readings") > 0)
            .drop("_age", "first_minute", "last_minute")
        )

    def totals(self, *keys: str, include_inactive: bool = False) -> DataFrame:
        """Aggregate current metrics and their ``previous_`` counterparts per period and ``keys``.

        The metrics are ``displays``, ``affected_displays``, ``readings``, ``outages`` and ``downtime_min``. Groups
        with readings only in the previous period are excluded unless ``include_inactive`` is set.
        """
        aggregates = {}
        for side, prefix in ((CURRENT, ""), (PREVIOUS, "previous_")):
            matches_side = F.col("side") == side
            aggregates[f"{prefix}displays"] = F.count_if(matches_side)
            aggregates[f"{prefix}affected_displays"] = F.count_if(
                matches_side & (F.col("outages") > 0)
            )
            for name in ("readings", "outages", "downtime_min"):
                aggregates[prefix + name] = total(name, where=matches_side)
        per_display = (
            self.slices()
            .groupBy(*PERIOD_COLUMNS, *keys, "side", "id_display")
            .agg(*_sum_aggregates())
        )
        totals = per_display.groupBy(*PERIOD_COLUMNS, *keys).agg(
            *alias_columns(**aggregates)
        )
        return totals if include_inactive else totals.filter(F.col("readings") > 0)

    def daily_totals(self, *keys: str) -> DataFrame:
        """Aggregate displays, readings, outages and downtime per current period, ``keys`` and date."""
        return (
            self.slices([CURRENT])
            .groupBy(*PERIOD_COLUMNS, *keys, "report_date")
            .agg(F.count_distinct("id_display").alias("displays"), *_sum_aggregates())
        )


def _sum_aggregates() -> list[Column]:
    downtime = F.col("downtime_min")
    return alias_columns(
        readings=F.sum("readings"),
        outages=F.count_if(downtime > 0),
        downtime_min=F.sum(downtime),
    )
