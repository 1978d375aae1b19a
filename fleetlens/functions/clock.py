"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from fleetlens.functions import ColumnOrName, to_column

MINUTE = 60
HALF_HOUR = 1_800
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"


def date_pattern(separator: str = "-") -> str:
    """Return a regex that matches valid calendar dates in year, month, day order.

    Filters use it to validate dates in a single pass, several times faster than parsing them.
    """
    month_and_day = "|".join(
        months + separator + days
        for months, days in [
            ("(?:0[1-9]|1[0-2])", r"(?:0[1-9]|1\d|2[0-8])"),
            ("(?:0[13-9]|1[0-2])", "(?:29|30)"),
            ("(?:0[13578]|1[02])", "31"),
        ]
    )
    return rf"(?:\d{{4}}{separator}(?:{month_and_day})|{_LEAP_YEAR}{separator}02{separator}29)"


_UTC_TIMESTAMP_PATTERN = (
    rf"^{date_pattern()} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\+00:00\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def within(time: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is in the half-open interval [start, end)."""
    time = to_column(time)
    return (time >= lit(as_utc(start))) & (time < lit(as_utc(end)))


def period_number(time: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` since the Unix epoch."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Truncate the timestamp to the start of its period of length `seconds`."""
    return timestamp_seconds(period_number(time, seconds) * seconds)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def slot_of_day(time: ColumnOrName, seconds: int = HOUR) -> Column:
    """Return the zero-based index of the timestamp's hour (or other period) within its day."""
    return pmod(period_number(time, seconds), lit(DAY // seconds)).cast("int")


def is_weekend(time: ColumnOrName) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return weekday(utc_date(time)) >= 5


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded towards negative infinity."""
    return floor(micros_between(start, end) / MICROS_PER_SECOND)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a 'yyyy-MM-dd' string as a date, returning null if it is invalid."""
    text = to_column(text)
    return when(text.rlike(rf"^{date_pattern()}\z"), text.try_cast("date"))


def is_utc_timestamp_string(text: ColumnOrName) -> Column:
    """Check for a valid 'yyyy-MM-dd HH:mm:ss+00:00' string. This format sorts chronologically."""
    return to_column(text).rlike(_UTC_TIMESTAMP_PATTERN)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a string validated by `is_utc_timestamp_string`, 3x as fast as a date formatter."""

    def parse_two_digits(position: int) -> Column:
        return substring(text, position, 2).try_cast("bigint")

    days = unix_date(substring(text, 1, 10).try_cast("date")).cast("bigint")
    hours = parse_two_digits(12)
    minutes = parse_two_digits(15)
    seconds = parse_two_digits(18)
    return timestamp_seconds(days * DAY + hours * HOUR + minutes * MINUTE + seconds)


def parse_time_text(text: ColumnOrName) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss+00:00' string, returning null if it is invalid."""
    return when(is_utc_timestamp_string(text), parse_utc_timestamp(text))


def time_text(time: ColumnOrName) -> Column:
    """Format the timestamp as 'yyyy-MM-dd HH:mm:ss+00:00', dropping fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp_ntz = timestamp_add("SECOND", unix_seconds(time), epoch)
    return concat(utc_timestamp_ntz.cast("string"), lit("+00:00"))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 calendar date or timestamp; null if invalid. The zone defaults to UTC."""
    text = to_column(text)

    def extract_group(group: int, default: str) -> Column:
        return regexp_replace(
            regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group), "^$", default
        )

    normalized = format_string(
        "%sT%s:%s:%s.%s%s",
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3"),
        *(extract_group(group, "00") for group in (4, 5, 6, 7)),
        extract_group(8, "Z"),
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))
