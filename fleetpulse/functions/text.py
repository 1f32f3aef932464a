"""Extract and normalize identifiers in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ColumnOrName

# Matches the zone id in a ticket description.
ZONE_ID_PATTERN = r"(?i)Zona:\s*(\d+)"


def extract_zone_id(description: ColumnOrName) -> Column:
    """Extract the first zone id from a description, or null if there is none or it overflows a bigint."""
    return F.regexp_extract(description, ZONE_ID_PATTERN, 1).try_cast("bigint")


def normalize_mac(mac: ColumnOrName) -> Column:
    """Uppercase a MAC address and strip colons, dashes and spaces."""
    return F.translate(F.upper(mac), ":- ", "")


def boot_time_key(boot_time: ColumnOrName) -> Column:
    """Return the day and hour of a ``day, hour, minute`` boot time. The minute jitters even without a reboot."""
    return F.substring_index(boot_time, ",", 2)


def boot_changed(boot_time: ColumnOrName, previous_boot_time: ColumnOrName) -> Column:
    """Return whether the device rebooted between two readings. Two null boot times compare as equal."""
    return ~boot_time_key(boot_time).eqNullSafe(boot_time_key(previous_boot_time))
