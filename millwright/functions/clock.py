"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date, timedelta

from millwright.functions.numeric import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(value: date) -> str:
    """Format a naive datetime, or a date at midnight, as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> str:
    """Format a duration as an interval literal."""
    return f"INTERVAL {to_micros(duration)} MICROSECONDS"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"bigint(CAST({end} - {start} AS decimal(18, 6)) * 1000000)"


def hours_between(start: str, end: str) -> str:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / {to_micros(HOUR)})"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + ({micros}) * INTERVAL 1 MICROSECOND)"


def to_utc(instant: str) -> str:
    """Convert a time zone-aware timestamp, such as a file's modification time, to ``TIMESTAMP_NTZ`` in UTC."""
    return from_epoch_micros(f"unix_micros({instant})")


def time_bucket_index(timestamp: str, width: timedelta) -> str:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    if width == DAY:
        return f"bigint(unix_date(date({timestamp})))"
    return floor_div(epoch_micros(timestamp), to_micros(width))


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS timestamp_ntz))"


def week_start(timestamp: str) -> str:
    """Return the Monday of the timestamp's calendar week."""
    return f"trunc(date({timestamp}), 'WEEK')"
