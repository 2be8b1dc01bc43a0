"""Arithmetic on timezone-naive UTC timestamps, independent of the session and system time zones."""

from datetime import datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_YEAR = 365 * 24 * 3600


def minute_epoch(timestamp: str) -> str:
    """Truncate a timestamp to the minute and return it in epoch seconds."""
    return f"(unix_date(cast({timestamp} AS date)) * 86400L + hour({timestamp}) * 3600 + minute({timestamp}) * 60)"


def period_epoch(timestamp: str, window_minutes: int) -> str:
    """Return the start of the tumbling window that contains the timestamp, in epoch seconds."""
    return f"(floor({minute_epoch(timestamp)} / {window_minutes * 60}) * {window_minutes * 60})"


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds, with up to six decimal places, to a timestamp."""
    return f"({EPOCH} + ({seconds}) * INTERVAL '1' SECOND)"


def whole_seconds(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return f"cast({end} - {start} AS bigint)"


def years_between(start: str, end: str) -> str:
    """Return the number of 365-day years from `start` to `end`, with microsecond precision."""
    return f"(double(cast({end} - {start} AS decimal(18,6))) / {SECONDS_PER_YEAR})"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(cast({timestamp} AS date), 'month')"


def time_literal(timestamp: datetime) -> str:
    """Format a naive Python datetime as a SQL literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"
