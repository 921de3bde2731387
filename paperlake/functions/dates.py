"""Date and time expressions. Timestamps are interpreted in UTC; dates in strings get no time zone conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    try_to_date,
    unix_date,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400
_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_TIME_OF_DAY = rf"{_HOUR}:[0-5]\d:[0-5]\d"
_MONTH_NAME = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_ISO_DATE = rf"^{_YEAR}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DATE}T{_TIME_OF_DAY}(?:\.\d+)?"

# Matches an RFC 2822 timestamp such as "Tue, 8 Mar 2022 09:05:00 GMT", capturing the date and the time of day.
_RFC2822_TIMESTAMP = rf"^(?:[A-Za-z]{{3}}, )?(\d\d? {_MONTH_NAME} {_YEAR}) ({_TIME_OF_DAY}) (?:GMT|[+-]{_HOUR}[0-5]\d)\z"


def utc_date(timestamp_col: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    return timestamp_seconds(unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def format_utc_timestamp(timestamp_col: Column | str) -> Column:
    """An instant in whole seconds, like ``2026-03-08T09:05:00+00:00``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp_col), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def year_of(date_col: Column | str) -> Column:
    return year(date_col).cast("long")


def month_key(date_col: Column | str) -> Column:
    """Return the month of a date as a ``yyyymm`` integer."""
    return year(date_col) * 100 + month(date_col)


def month_index(date_col: Column | str) -> Column:
    """Return the month of a date as an index in which consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time and offset. Return null if there is none."""
    return when(text.rlike(_ISO_DATE), substring(text, 1, 10).try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    with_offset = when(text.rlike(rf"{_ISO_TIME}(?:Z|[+-]\d\d:\d\d)\z"), text).when(
        text.rlike(rf"{_ISO_TIME}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_rfc2822_date(text: Column) -> Column:
    """Parse the date of an RFC 2822 timestamp, ignoring its offset. Return null unless the whole string is valid."""
    return try_to_date(regexp_extract(text, _RFC2822_TIMESTAMP, 1), "d MMM yyyy")


def rfc2822_to_iso(text: Column) -> Column:
    """Convert an RFC 2822 timestamp to ISO 8601, preserving its offset. Return null if it is invalid.

    The zone ``-0000`` means that the offset is unknown, so the output omits it.
    """
    numeric_offset = concat(substring(text, -5, 3), lit(":"), substring(text, -2, 2))
    offset = (
        when(text.endswith("GMT"), "+00:00")
        .when(text.endswith("-0000"), "")
        .otherwise(numeric_offset)
    )
    return concat(
        parse_rfc2822_date(text).cast("string"),
        lit("T"),
        regexp_extract(text, _RFC2822_TIMESTAMP, 2),
        offset,
    )
