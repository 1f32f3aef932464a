"""Availability, health and risk scores, and projections based on them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ColumnOrName, as_column, case_when
from fleetpulse.functions.numbers import clamp, to_decimal, percent
from fleetpulse.functions.times import MINUTES_PER_DAY
from fleetpulse.settings import PROJECTED_POINTS

# Ordered (threshold, result) pairs. The first match wins and the last pair is the default.
ThresholdScale = Sequence[tuple[float | None, int | str]]

# The four components of the health score, and the status for each range of the total.
AVAILABILITY_POINTS = ((99, 45), (97, 38), (95, 30), (90, 20), (None, 10))
DOWNTIME_FRACTION_POINTS = ((0.01, 25), (0.03, 18), (0.05, 10), (None, 5))
REPAIR_MINUTES_POINTS = ((35, 20), (60, 15), (120, 8), (None, 3))
OUTAGE_COUNT_POINTS = ((0, 10), (2, 7), (5, 4), (None, 1))
HEALTH_STATUS = (
    (85, "saudável"),
    (70, "degradada"),
    (50, "crítica"),
    (None, "colapso"),
)

# Link status by the percentage of the day's minutes in which the link reported.
LINK_STATUS = ((99, "Excelente"), (95, "Normal"), (90, "Degradado"), (None, "Crítico"))

# Points for each risk factor, followed by the thresholds for high and medium risk.
AVAILABILITY_FELL_POINTS = 35
DOWNTIME_ROSE_POINTS = 25
REPAIRS_SLOWED_POINTS = 20
MANY_OUTAGES_POINTS = 20
HIGH_RISK_SCORE, MEDIUM_RISK_SCORE = 70, 40
HIGH_RISK_OUTAGES, MEDIUM_RISK_OUTAGES = 5, 3
HIGH_RISK_DAYS, MEDIUM_RISK_DAYS = 3, 7
RISK_LEVELS = ("alto", "médio", "baixo")

TRENDS = ("melhora", "piora", "estável")

# Minimum margin above the availability goal, in percentage points, for a zone to be considered stable.
STABLE_MARGIN = 3


def lookup_by_lower_bound(value: ColumnOrName, scale: ThresholdScale) -> Column:
    """Return the result of the first entry in ``scale`` where ``value >= bound``."""
    return case_when(
        [(as_column(value) >= bound, result) for bound, result in scale[:-1]],
        scale[-1][1],
    )


def lookup_by_upper_bound(value: ColumnOrName, scale: ThresholdScale) -> Column:
    """Return the result of the first entry in ``scale`` where ``value <= bound``."""
    return case_when(
        [(as_column(value) <= bound, result) for bound, result in scale[:-1]],
        scale[-1][1],
    )


def capacity_minutes(display_count: ColumnOrName, days: Column | int) -> Column:
    """Return the maximum possible uptime in minutes for the given number of displays and days."""
    return as_column(display_count) * days * MINUTES_PER_DAY


def uptime_percent(downtime: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Return uptime as a percentage of capacity, to 2 decimal places. The result may be negative."""
    return percent(as_column(capacity) - as_column(downtime), capacity)


def availability_percent(downtime: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Return the uptime percentage floored at 0, or 100 when capacity is zero."""
    return F.coalesce(uptime_percent(F.least(downtime, capacity), capacity), F.lit(100))


def health_score(
    availability: ColumnOrName,
    downtime_fraction: ColumnOrName,
    repair_min: ColumnOrName,
    outages: ColumnOrName,
) -> Column:
    """Compute the operational health score, from 19 to 100."""
    return (
        lookup_by_lower_bound(availability, AVAILABILITY_POINTS)
        + lookup_by_upper_bound(downtime_fraction, DOWNTIME_FRACTION_POINTS)
        + lookup_by_upper_bound(repair_min, REPAIR_MINUTES_POINTS)
        + lookup_by_upper_bound(outages, OUTAGE_COUNT_POINTS)
    )


def health_status(score: ColumnOrName) -> Column:
    return lookup_by_lower_bound(score, HEALTH_STATUS)


def link_status(availability: ColumnOrName) -> Column:
    return lookup_by_lower_bound(availability, LINK_STATUS)


def zone_status(zone_uptime: ColumnOrName, goal: ColumnOrName) -> Column:
    """Classify a zone's uptime against its company's availability goal."""
    margin = as_column(zone_uptime) - to_decimal(goal)
    return lookup_by_lower_bound(
        margin, ((STABLE_MARGIN, "Estável"), (0, "Em Risco"), (None, "Crítico"))
    )


def risk_score(
    availability_fell: Column,
    downtime_rose: Column,
    repairs_slowed: Column,
    outages: ColumnOrName,
) -> Column:
    """Compute the operational risk score, from 0 to 100, by summing the points of the risk factors that apply."""
    risk_factors = (
        (availability_fell, AVAILABILITY_FELL_POINTS),
        (downtime_rose, DOWNTIME_ROSE_POINTS),
        (repairs_slowed, REPAIRS_SLOWED_POINTS),
        (as_column(outages) >= HIGH_RISK_OUTAGES, MANY_OUTAGES_POINTS),
    )
    return sum(
        F.when(condition, points).otherwise(0) for condition, points in risk_factors
    )


def risk_level(
    score: ColumnOrName,
    days_left: ColumnOrName | None = None,
    levels: Sequence[str] = RISK_LEVELS,
) -> Column:
    """Map a risk score to a level, escalating when few days remain until the goal is breached."""
    is_high = as_column(score) >= HIGH_RISK_SCORE
    is_medium = as_column(score) >= MEDIUM_RISK_SCORE
    if days_left is not None:
        is_high |= as_column(days_left) <= HIGH_RISK_DAYS
        is_medium |= as_column(days_left) <= MEDIUM_RISK_DAYS
    return F.when(is_high, levels[0]).when(is_medium, levels[1]).otherwise(levels[2])


def recurrence_risk(
    outages: ColumnOrName, levels: Sequence[str] = RISK_LEVELS
) -> Column:
    """Map a zone's outage count to a risk level."""
    return lookup_by_lower_bound(
        outages, list(zip((HIGH_RISK_OUTAGES, MEDIUM_RISK_OUTAGES, None), levels))
    )


def trend_label(change: ColumnOrName, labels: Sequence[str] = TRENDS) -> Column:
    """Return the label for a positive, negative or zero change."""
    return (
        F.when(as_column(change) > 0, labels[0])
        .when(as_column(change) < 0, labels[1])
        .otherwise(labels[2])
    )


def allowed_downtime(goal: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Return the downtime budget in minutes for an availability goal."""
    return (100 - to_decimal(goal)) * as_column(capacity) / 100


def days_to_breach(
    downtime: ColumnOrName, budget: ColumnOrName, period_days: ColumnOrName
) -> Column:
    """Return whole days until the downtime budget runs out at the period's burn rate, or null with no downtime."""
    downtime = as_column(downtime)
    remaining = clamp(as_column(budget) - downtime, low=0)
    return F.when(
        downtime > 0,
        F.call_function("div", remaining * as_column(period_days), downtime),
    )


def extrapolate(
    current: ColumnOrName, previous: ColumnOrName, steps: Column | int = 1
) -> Column:
    """Extrapolate linearly ``steps`` ahead from the previous and current values."""
    return as_column(current) + (as_column(current) - as_column(previous)) * steps


def project_series(
    series: ColumnOrName,
    low: int | None = None,
    high: int | None = None,
    num_points: int = PROJECTED_POINTS,
) -> Column:
    """Extrapolate linearly from an array's last two elements. Returns an empty array if it has fewer than two."""
    last = F.try_element_at(series, F.lit(-1))
    previous = F.try_element_at(series, F.lit(-2))
    steps = F.when(
        F.size(series) >= 2, F.sequence(F.lit(1), F.lit(num_points))
    ).otherwise(F.array())
    return F.transform(
        steps, lambda step: clamp(extrapolate(last, previous, step), low, high)
    )
