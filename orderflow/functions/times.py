"""Order timestamp parsing and UTC calendar arithmetic."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    month,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from orderflow.functions import ColumnOrName
from orderflow.functions.text import matches

# Timestamp format used by producers in order files and messages.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

GRAINS = ("hour", "day", "week", "month", "quarter", "year")

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_WIRE_TIME = _DATE + r" \d\d:\d\d:\d\d"
# ISO 8601 with optional separators. Captures year to second, fraction, and offset hour and minute.
_ISO_TIME = (
    r"(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(?:Z|([+-]\d\d)(?::?(\d\d))?)?"
)


def parse_wire_time(text: ColumnOrName) -> Column:
    """Strictly parse a wire-format timestamp as UTC, returning null if it is invalid."""
    return when(matches(text, _WIRE_TIME), _append_utc_suffix(text)).try_cast(
        "timestamp"
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a wire-format, date-only or ISO 8601 timestamp, assuming UTC if it has no offset.

    Anything else becomes null. A plain cast would also accept fragments like `2026` and `10:30`.
    """
    extended_iso = regexp_replace(text, _ISO_TIME, "$1-$2-$3T$4:$5:$6.$7\\0$8:$9")
    # Omitted components (zone, seconds or offset minutes) are now empty and need defaults.
    with_zone = regexp_replace(extended_iso, r"(\.\d+):$", "$1Z")
    return (
        when(matches(text, _WIRE_TIME), _append_utc_suffix(text))
        .when(matches(text, _DATE), concat(text, lit("T00:00:00Z")))
        .when(matches(text, _ISO_TIME), regexp_replace(with_zone, r":(?!\d)", ":00"))
        .try_cast("timestamp")
    )


def format_wire_time(time: ColumnOrName) -> Column:
    """Format a timestamp in the wire format, in UTC with second precision."""
    since_epoch = make_dt_interval(secs=unix_seconds(time))
    return (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def _append_utc_suffix(text: ColumnOrName) -> Column:
    return concat(text, lit("Z"))


def utc_day_start(day: date) -> Column:
    """Return the start of a UTC day as a literal, which allows predicate pushdown."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def time_bucket(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, in intervals of `bucket_seconds` since the epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def utc_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(time, HOUR) * HOUR)


def utc_date(time: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def month_number(day: ColumnOrName) -> Column:
    """Return a month index for the date that increases by one each month, across years."""
    return year(day) * 12 + month(day)


def period_start(time: ColumnOrName, grain: str) -> Column:
    """Truncate a timestamp to the given grain in UTC. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    if grain == "hour":
        return utc_hour(time)
    first_day = utc_date(time) if grain == "day" else trunc(utc_date(time), grain)
    return timestamp_seconds(unix_date(first_day).cast("bigint") * DAY)
