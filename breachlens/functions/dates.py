"""Lenient date and timestamp parsing, and UTC date arithmetic independent of session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    year,
)

# Source date formats, in order of precedence.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_FORMAT_FIELDS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d{2})",
    "M": r"(?<month>\d{1,2})",
    "dd": r"(?<day>\d{2})",
    "d": r"(?<day>\d{1,2})",
}

# Regex components of an ISO 8601 timestamp.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_SECOND_PATTERN = rf"{_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def lenient_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format, returning null for invalid input.

    Surrounding spaces and any time component are ignored. Formats consist of ``yyyy``, ``MM``,
    ``M``, ``dd``, ``d`` and separators.
    """
    candidates = []
    for date_format in formats:
        date_regex = re.sub(
            "yyyy|MM?|dd?", lambda m: _FORMAT_FIELDS[m[0]], re.escape(date_format)
        )
        full_regex = rf"(?s)^ *{date_regex}(?:[ T].*)?\z"
        iso_date = regexp_replace(text, full_regex, "${year}-${month}-${day}")
        candidates.append(when(text.rlike(full_regex), iso_date))
    return coalesce(*candidates).try_cast("date")


def lenient_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    normalized = (
        when(text.rlike(rf"^{_SECOND_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_SECOND_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"^{_MINUTE_PATTERN}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"^{_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            regexp_replace(text, _MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_micros = _floor_micros(instant, MICROS_PER_DAY)
    return date_from_unix_date(
        call_function("div", midnight_micros, lit(MICROS_PER_DAY))
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(_floor_micros(instant, MICROS_PER_HOUR))


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def _floor_micros(instant: Column, unit_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(unit_micros))
