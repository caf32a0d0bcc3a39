"""Time arithmetic on ``timestamp_ntz`` values that represent UTC.

These functions are independent of the session time zone. They avoid applying ``timestamp_diff``,
``date_trunc`` and ``unix_micros`` to ``timestamp_ntz`` values, because those convert to the session
time zone and shift times that fall in a daylight saving gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000

# Log timestamp format: ISO 8601 in UTC with up to three fractional digits.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?Z\z"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse a log timestamp, returning null if it is invalid.

    The format is validated first because a plain cast would silently drop a time zone offset.
    """
    text = as_column(text)
    ntz_text = F.substring_index(text, "Z", 1)
    return F.when(text.rlike(_EVENT_TIME_PATTERN), ntz_text.try_cast("timestamp_ntz"))


def timestamp(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret the value as local time."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Build an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def to_utc(instant: ColumnOrName) -> Column:
    """Convert a zoned timestamp, such as a file modification time, to ``timestamp_ntz`` in UTC."""
    return timestamp(EPOCH) + interval(MICROSECOND) * F.unix_micros(instant)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in whole microseconds."""
    return F.call_function(
        "div", as_column(end) - as_column(start), interval(MICROSECOND)
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def time_bucket_index(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.call_function(
        "div", as_column(time) - timestamp(datetime.min), interval(width)
    )


def time_bucket_start(time: ColumnOrName, width: timedelta) -> Column:
    """Truncate the timestamp to its bucket start. Days start at midnight, weeks on Monday."""
    return timestamp(datetime.min) + interval(width) * time_bucket_index(time, width)


def day_of(time: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return F.trunc(day_of(time), "week")
