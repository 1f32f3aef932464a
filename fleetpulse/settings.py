"""Business rules for the fleet. Functions use them as parameter defaults, so callers can override them."""

from typing import NamedTuple


class AlertThreshold(NamedTuple):
    """An alert rule: ``metric`` is breached while ``column`` is strictly above ``ceiling``."""

    metric: str
    column: str
    ceiling: float


# Alert thresholds: percent utilization for CPU, RAM and disk, milliseconds for latency.
ALERT_THRESHOLDS = (
    AlertThreshold("cpu", "cpu_percentual", 49.0),
    AlertThreshold("ram", "ram_percentual", 59.0),
    AlertThreshold("disco", "disco_percentual", 59.0),
    AlertThreshold("latencia", "latencia", 20.0),
)

# Reporting period lengths in days, keyed by the label each dashboard shows.
OPERATIONS_PERIODS = {"semanal": 7, "duas_semanas": 14, "mensal": 30}
ROW_UPTIME_PERIODS = {"semanal": 7, "quinzenal": 14, "mensal": 30}
FORTNIGHT_DAYS = 14

# Agents report once a minute. A gap longer than OUTAGE_TOLERANCE_MIN is an outage. Daily uptime is
# stricter and counts any time beyond UPTIME_TOLERANCE_MIN as downtime.
OUTAGE_TOLERANCE_MIN = 2
UPTIME_TOLERANCE_MIN = 1.5

# Default service levels, used when no service contract specifies them.
DEFAULT_GOAL = 95.0
DEFAULT_SLA_MIN = 45

# The company whose first service contract sets the goal of the fleet-wide dashboard.
FLEET_GOAL_COMPANY = 1

# Sentinel latency that an agent reports when its ping gets no response.
LOST_PING_SENTINEL = -1.0

# A row received within this many minutes of its capture is on time.
ON_TIME_MIN = 10

# Number of trailing days held out for model evaluation. Models are trained on the earlier data.
HOLDOUT_DAYS = 14

RETAINED_DATES = 7
PROJECTED_POINTS = 4
RANKING_SIZE = 5
