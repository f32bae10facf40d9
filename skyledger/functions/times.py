"""UTC time arithmetic. None of these expressions depends on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, floor_div

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
COLLECTION_INTERVAL = timedelta(hours=2)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}{_MINUTE_PATTERN}{_SECONDS_PATTERN}(Z|[+-]\d\d(:?\d\d)?)\z"
)
# ISO ordinal date (year, day) or week date (year, week, weekday). Seven bare digits are a number, not a date.
_ORDINAL_OR_WEEK_DATE_PATTERN = (
    r"\A(\d{4})(?:(?:-|(?=\d{3}T))(\d{3})|-?W(\d\d)-?([1-7]))(?=[T ]|\z)"
)
# Regex replacements, applied in order, that fill in missing separators, time, minutes, seconds and offset.
_ISO_NORMALISATION_RULES = (
    (r"\A(\d{4})(\d\d)(\d\d)T", "$1-$2-$3T"),
    (r"(?<=T\d\d|T\d{4})(?=\d\d)", ":"),
    (",", "."),
    (rf"\A{_DATE_PATTERN}\z", "$0T00"),
    (rf"\A{_DATE_PATTERN}T\d\d(?![:.])", "$0:00"),
    (rf"\A{_DATE_PATTERN}{_MINUTE_PATTERN}(?![:.])", "$0:00"),
    (rf"\A{_DATE_PATTERN}{_MINUTE_PATTERN}{_SECONDS_PATTERN}\z", "$0Z"),
)
# About 292,000 years: the maximum timestamp, minus a month of headroom for window and delay arithmetic.
_MAX_EPOCH_SECONDS = 2**63 // 10**6 - 31 * 86_400


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def period_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the period containing `timestamp`, counting periods of `interval` from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(interval))


def period_start(index: Column, interval: timedelta) -> Column:
    return F.timestamp_micros(index.cast("bigint") * to_micros(interval))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round `timestamp` down to the start of its period."""
    return period_start(period_index(timestamp, interval), interval)


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_wall_time(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar, week or ordinal date-time, as UTC unless it has an offset; null if invalid.

    A plain cast would also accept strings such as `2024` or `12:00`, and would use the session time zone.
    """
    normalised = F.when(
        text.rlike(_ORDINAL_OR_WEEK_DATE_PATTERN), _with_calendar_date(text)
    ).otherwise(text)
    for pattern, replacement in _ISO_NORMALISATION_RULES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    iso_text = F.when(text.rlike(_TIMESTAMP_PATTERN), text).otherwise(
        F.regexp_extract(normalised, _TIMESTAMP_PATTERN, 0)
    )
    return iso_text.try_cast("timestamp")


def _with_calendar_date(text: Column) -> Column:
    """Replace the ordinal or week date in `text` with a calendar date; null if the year has no such day or week."""
    year, day, week, weekday = (
        F.regexp_extract(text, _ORDINAL_OR_WEEK_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2, 3, 4)
    )
    # ISO week 1 is the week containing 4 January.
    january_4 = F.make_date(year, F.lit(1), F.lit(4))
    date = F.date_add(
        january_4,
        F.coalesce(day - 4, 7 * (week - 1) + weekday - 1 - F.weekday(january_4)),
    )
    is_valid = (F.dayofyear(date) == day) | (F.weekofyear(date) == week)
    return F.when(
        is_valid,
        F.regexp_replace(
            text, F.lit(_ORDINAL_OR_WEEK_DATE_PATTERN), date.cast("string")
        ),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null if out of range."""
    return F.when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )
