"""Column expressions for timestamps without a time zone (`timestamp_ntz`).

Spark's `timestamp_diff`, `date_trunc`, `date_format` and `lit(datetime)` all convert through the session time zone
and give incorrect results around daylight-saving transitions. These helpers avoid that conversion.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_replace,
    rpad,
    trunc,
    unix_micros,
    when,
    window,
)

from tallyflow.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
_DURATION_PATTERN = re.compile(
    r"\s*([0-9]+)\s+(minute|hour|day|week)s?\s*", re.IGNORECASE
)


def parse_duration(text: str) -> timedelta:
    """Parse a whole number of minutes, hours, days or weeks, such as `"30 minutes"` or `"1 Day"`."""
    match = _DURATION_PATTERN.fullmatch(text)
    if not match:
        raise ValueError(
            f"{text!r} is not a whole number of minutes, hours, days or weeks"
        )
    return timedelta(**{f"{match[2].lower()}s": int(match[1])})


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def floor_to_step(moment: datetime, step: timedelta) -> datetime:
    """Round `moment` down to the start of its epoch-aligned slot."""
    return moment - (moment - EPOCH) % step


def ceil_to_step(moment: datetime, step: timedelta) -> datetime:
    """Return the first epoch-aligned slot boundary at or after `moment`."""
    return moment + (EPOCH - moment) % step


def time_literal(moment: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` with up to six fractional digits. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` with exactly six fractional digits."""
    return rpad(
        regexp_replace(as_column(time).cast("string"), r"(:\d\d)\z", "$1."), 26, "0"
    )


def steps_between(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Return the number of whole steps from `start` to `end`, truncated towards zero."""
    return call_function("div", as_column(end) - as_column(start), lit(step))


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return steps_between(time_literal(EPOCH), time, MICROSECOND)


def to_utc(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return time_literal(EPOCH) + lit(MICROSECOND) * unix_micros(instant)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return steps_between(start, end, MICROSECOND) / 1e6


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return steps_between(start, end, MICROSECOND) / 60e6


def slot_start(time: ColumnOrName, step: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `time`. Spark drops rows with a null `time`."""
    return window(time, format_interval(step))["start"]


def is_slot_start(time: ColumnOrName, step: timedelta) -> Column:
    """Return true if `time` is exactly on an epoch-aligned slot boundary."""
    return epoch_micros(time) % (step // MICROSECOND) == 0


def date_of(time: ColumnOrName) -> Column:
    """Extract the calendar date."""
    return as_column(time).cast("date")


def week_start_date(time: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(date_of(time), "week")


def start_of_day(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight, as a `timestamp_ntz`."""
    return date_of(time).cast("timestamp_ntz")
