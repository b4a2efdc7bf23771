"""Helpers for timestamps without a time zone (``timestamp_ntz``) and calendar attributes.

The sources record wall-clock times. Several Spark functions, including ``date_trunc`` and ``date_format``, convert
these through the session time zone and shift values that fall in a DST transition. The functions here do not.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName, column
from starmart.functions.text import strip_text

TIMESTAMP = "timestamp_ntz"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"

# Always use English names, regardless of locale.
_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def parse_timestamp(
    value: ColumnOrName, time_format: str | None = TIME_FORMAT
) -> Column:
    """Parse a timestamp, returning null unless it is valid and matches ``time_format`` exactly.

    With ``time_format=None``, any format supported by ``parse_iso_timestamp`` is accepted.
    """
    text = column(value)
    if time_format is None:
        return parse_iso_timestamp(text)
    if time_format == TIME_FORMAT:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X")
    )
    return timestamp_literal(datetime(1970, 1, 1)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(utc_timestamp)


def parse_iso_timestamp(value: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time after a space or ``T`` (default midnight). Return null if invalid.

    The time must include minutes and may include seconds with up to six fractional digits. Surrounding whitespace is
    ignored. A UTC offset after the time, such as ``Z`` or ``-03:00``, is dropped without adjusting the time.
    """
    text = strip_text(value)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.regexp_replace(text, rf"{_UTC_OFFSET_PATTERN}\z", "").try_cast(TIMESTAMP),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(TIMESTAMP)


def day_of(value: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(value).cast("date")


def truncate_to_hour(value: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(value).cast(TIMESTAMP) + F.make_dt_interval(
        hours=F.hour(column(value))
    )


def month_key(value: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer."""
    day = day_of(value)
    return F.year(day) * 100 + F.month(day)


def date_key(value: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(value) * 100 + F.dayofmonth(day_of(value))


def month_index(key: ColumnOrName) -> Column:
    """Convert a yyyyMM key to a sequential month index."""
    return (F.floor(column(key) / 100) * 12 + column(key) % 100).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down, treating every day as 86,400 seconds."""
    return F.floor((column(end) - column(start)).cast("decimal(24,6)")).cast("bigint")


def period_labels(key: ColumnOrName) -> dict[str, Column]:
    """Return the period labels for a yyyyMM key by grain, e.g. ``2017-03``, ``2017-Q1``, ``2017`` and ``all``."""
    digits = F.lpad(column(key).cast("string"), 6, "0")
    year = F.substring(digits, 1, 4)
    quarter = F.ceil(column(key) % 100 / 3).cast("string")
    return {
        "month": F.concat(year, F.lit("-"), F.substring(digits, 5, 2)),
        "quarter": F.concat(year, F.lit("-Q"), quarter),
        "year": year,
        "all": F.lit("all"),
    }


def calendar_attributes(value: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension columns, using English names, ISO weeks and ISO weekdays (Monday=1, Sunday=7)."""
    day = day_of(value)
    weekday = F.weekday(day) + 1
    return {
        "date_key": date_key(day),
        "full_date": day,
        "day_of_month": F.dayofmonth(day),
        "month_number": F.month(day),
        "month_name": F.element_at(F.lit(_MONTHS), F.month(day)),
        "quarter_number": F.quarter(day),
        "year_number": F.year(day),
        "week_of_year": F.weekofyear(day),
        "day_of_week_number": weekday,
        "day_of_week_name": F.element_at(F.lit(_WEEKDAYS), weekday),
        "is_weekend": weekday >= 6,
    }
