"""Parsing and arithmetic for UTC ``timestamp_ntz`` values, independent of the session time zone."""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    named_struct,
)

# Timestamp formats: the expected agent format, incorrect formats that agents are known to send, and the
# issue tracker format, which is followed by a UTC offset such as -0300.
CAPTURE_FORMAT = "dd-MM-yyyy HH:mm:ss"
FALLBACK_FORMATS = (
    "dd-MM-yyyy HH:mm",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd HH:mm:ss",
)
TRACKER_FORMAT = "yyyy-MM-ddTHH:mm:ss.SSS"

# Date format used by the dashboards.
DATE_FORMAT = "dd-MM-yyyy"

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MINUTES_PER_DAY = 1440

# Regexes for specific format fields. All other fields match any two digits.
_FIELD_REGEXES = {"yyyy": r"(?!0000)\d\d\d\d", "ss": r"[0-5]\d", "SSS": r"\d\d\d"}
_FORMAT_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss|SSS")
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_UTC_OFFSET_PATTERN = r"^[+-]((0\d|1[0-7])[0-5]\d|1800)\z"
_EPOCH = datetime(1970, 1, 1)


def parse_time(
    text: ColumnOrName, time_format: str = CAPTURE_FORMAT, to_minute: bool = False
) -> Column:
    """Parse ``text`` with a fixed-width format, returning null unless the entire string is a valid timestamp.

    The string is rearranged into ISO order and cast. Unlike ``to_timestamp``, this involves no time zone and
    avoids throwing an exception for each malformed row.
    """
    text = as_column(text)
    regex = _FORMAT_FIELD_PATTERN.sub(
        lambda field: _FIELD_REGEXES.get(field.group(), r"\d\d"), re.escape(time_format)
    )
    iso_length = len("yyyy-MM-dd HH:mm") if to_minute else len(time_format)
    iso_text = _reformat_time_string(text, time_format, _ISO_FORMAT[:iso_length])
    return F.when(text.rlike(rf"^{regex}\z"), iso_text.try_cast("timestamp_ntz"))


def _reformat_time_string(text: Column, src_fmt: str, dst_fmt: str) -> Column:
    """Convert an ASCII timestamp string from ``src_fmt`` to ``dst_fmt`` using as few substrings as possible."""
    raw_bytes, slices = text.cast("binary"), []
    while dst_fmt:
        size = max(
            size for size in range(len(dst_fmt) + 1) if dst_fmt[:size] in src_fmt
        )
        slices.append(
            raw_bytes.substr(src_fmt.index(dst_fmt[:size]) + 1, size)
            if size
            else F.lit(dst_fmt[0].encode())
        )
        dst_fmt = dst_fmt[size or 1 :]
    return F.concat(*slices).cast("string")


def parse_fallback_time(
    text: ColumnOrName, formats: tuple[str, ...] = FALLBACK_FORMATS
) -> Column:
    """Parse ``text`` with the first matching format into a (``time_format``, ``minute_ts``) struct, or null."""
    parsed_by_format = {
        time_format: parse_time(text, time_format, to_minute=True)
        for time_format in formats
    }
    return case_when(
        (
            minute_ts.isNotNull(),
            named_struct(time_format=F.lit(time_format), minute_ts=minute_ts),
        )
        for time_format, minute_ts in parsed_by_format.items()
    )


def parse_tracker_time(text: ColumnOrName) -> Column:
    """Parse an issue tracker timestamp such as ``2025-12-24T15:45:26.209-0300`` to UTC, or null if invalid."""
    text = as_column(text)
    local_ts = parse_time(text.substr(1, len(TRACKER_FORMAT)), TRACKER_FORMAT)
    offset = F.substr(text, F.lit(len(TRACKER_FORMAT) + 1))
    offset_min = offset.substr(1, 3).try_cast("int") * 60 + offset.try_cast("int") % 100
    return F.when(
        offset.rlike(_UTC_OFFSET_PATTERN), local_ts - offset_min * F.lit(MINUTE)
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def time_diff(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = MINUTE
) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def shift_time(
    ts: ColumnOrName, amount: int | Column, unit: timedelta = MINUTE
) -> Column:
    """Add ``amount`` units to a timestamp."""
    return as_column(ts) + (
        F.lit(amount * unit) if isinstance(amount, int) else amount * F.lit(unit)
    )


def as_date(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def hour_start(minute_ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. The input must already be truncated to the minute."""
    return shift_time(minute_ts, -F.minute(minute_ts))


def since_epoch(ts: ColumnOrName, unit: timedelta = MINUTE) -> Column:
    """Return the number of whole units since the Unix epoch."""
    return time_diff(timestamp_literal(_EPOCH), ts, unit)


def to_event_time(ts: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type that watermarks require."""
    return F.timestamp_micros(since_epoch(ts, MICROSECOND))


def from_event_time(ts: ColumnOrName) -> Column:
    """Convert an event time back to a UTC ``timestamp_ntz``. Inverse of :func:`to_event_time`."""
    return shift_time(timestamp_literal(_EPOCH), F.unix_micros(ts), MICROSECOND)


def format_time_of_day(ts: ColumnOrName, seconds: bool = False) -> Column:
    """Format the time of day as ``HH:mm`` or ``HH:mm:ss``."""
    return as_column(ts).cast("string").substr(12, 8 if seconds else 5)


def format_date(day: ColumnOrName) -> Column:
    return F.date_format(as_date(day), DATE_FORMAT)


def format_datetime(ts: ColumnOrName, seconds: bool = False) -> Column:
    """Format the date and time of day for the dashboards."""
    return F.concat(format_date(ts), F.lit(" "), format_time_of_day(ts, seconds))


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + DAY * offset for offset in range((end - start).days + 1)]
