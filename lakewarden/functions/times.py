"""Time arithmetic in UTC.

Spark's calendar functions depend on the session time zone. These helpers use epoch microseconds
instead, so results are the same in any session.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    current_timestamp,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UTC_OFFSET_PATTERN = r"Z|[+-]\d{2}(?::?\d{2})?"
_FULL_ISO_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_UTC_OFFSET_PATTERN})\z"
)
_ISO_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:{_UTC_OFFSET_PATTERN})?)?\z"


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a timezone-aware datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def clock(as_of: datetime | None) -> Column:
    """Return `as_of` as a literal, or the current timestamp if it is None."""
    return current_timestamp() if as_of is None else lit(as_of)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `time`."""
    return floor_div(unix_micros(time), to_micros(period))


def period_start(time: Column | str, period: timedelta) -> Column:
    """Truncate `time` to the start of its epoch-aligned period, such as its UTC minute or hour."""
    return timestamp_micros(period_index(time, period) * to_micros(period))


def shift_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `time`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def is_future_dated(max_clock_skew: timedelta | None) -> Column:
    """Check whether the event time is more than `max_clock_skew` ahead of the Kafka arrival time."""
    if max_clock_skew is None:
        return lit(False)
    return coalesce(
        micros_between("kafka_ts", "event_ts") > to_micros(max_clock_skew), lit(False)
    )


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of `time` in UTC."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_text(time: Column | str) -> Column:
    """`time` as `2025-03-01 08:00:05.25+00`: UTC, without trailing zeros in the fraction."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(time), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(utc_ntz.cast("string"), lit("+00"))


def parse_iso_time(text: Column) -> Column:
    """Parse an extended-format ISO 8601 string into a timestamp, or null if it is invalid.

    The time zone defaults to UTC and the time to midnight. The format is validated first because
    Spark's cast also accepts values such as `2024` or `12:30:00`.
    """
    with_time = regexp_replace(text, r"^.{10}\z", "$0T00:00")
    with_seconds = regexp_replace(with_time, r"^.{16}(?!:)", "$0:00")
    with_zone = regexp_replace(with_seconds, r"^.{19}[.\d]*\z", "$0Z")
    validated = when(text.rlike(_FULL_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_zone
    )
    return validated.try_cast("timestamp_ltz")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a string of exactly ten digits as epoch seconds. Any other input yields null."""
    return timestamp_seconds(when(text.rlike(r"^\d{10}\z"), text).cast("long"))
