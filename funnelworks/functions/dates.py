"""Date and time helpers. Timestamps are TIMESTAMP_NTZ in UTC, and no result depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat_ws,
    convert_timezone,
    date_add,
    expr,
    extract,
    find_in_set,
    lit,
    lower,
    substring,
    substring_index,
    to_date,
    trunc,
    when,
)

from funnelworks.functions.columns import ColumnOrName, as_column

UTC = "UTC"
GRAINS = ("daily", "weekly", "monthly", "quarterly", "annually")
TOTAL = "total"
GRAINS_AND_TOTAL = (*GRAINS, TOTAL)

_TRUNCATION_UNITS = {
    "weekly": "week",
    "monthly": "month",
    "quarterly": "quarter",
    "annually": "year",
}
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_DAY_MONTH_YEAR = r"\A[0-9]{1,2} [A-Za-z]{3} (?!0000)[0-9]{4}\z"
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def period_start(day: ColumnOrName, grain: str) -> Column:
    """Truncate ``day`` to the start of its period. Weeks start on Monday; 'total' starts on 0001-01-01."""
    if grain == "daily":
        return to_date(day)
    if grain == TOTAL:
        return to_date(expr(_ORIGIN))
    if grain not in _TRUNCATION_UNITS:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(GRAINS_AND_TOTAL)}"
        )
    return trunc(to_date(day), _TRUNCATION_UNITS[grain])


def month_of(day: ColumnOrName) -> Column:
    return period_start(day, "monthly")


def local_time(ts: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return as_column(ts) if zone == UTC else convert_timezone(lit(UTC), lit(zone), ts)


def local_date(ts: ColumnOrName, zone: str) -> Column:
    return to_date(local_time(ts, zone))


def day_start(day: date, zone: str) -> Column:
    """Return the start of ``day`` in ``zone`` as a UTC constant for comparison with stored timestamps."""
    midnight = expr(f"DATE '{day}'")
    return (
        midnight
        if zone == UTC
        else convert_timezone(lit(zone), lit(UTC), midnight.cast("timestamp_ntz"))
    )


def extract_date_parts(ts: ColumnOrName, *parts: str) -> list[Column]:
    """Extract timestamp parts such as 'year', 'month', 'hour' and 'minute' into columns with those names."""
    return [extract(lit(part), ts).alias(part) for part in parts]


def shift_date(day: ColumnOrName, unit: str, offset: int) -> Column:
    """Add days or months to a date, clamping to the last day of the target month if needed."""
    shift_functions = {"day": date_add, "month": add_months}
    if unit not in shift_functions:
        raise ValueError(f"unknown unit {unit!r}; choose 'day' or 'month'")
    return shift_functions[unit](day, offset)


def seconds_since_origin(ts: ColumnOrName) -> Column:
    """Return whole seconds since 0001-01-01. The result is never negative, so integer division floors it."""
    return (as_column(ts) - expr(_ORIGIN)).cast("long")


def micros_since_origin(ts: ColumnOrName) -> Column:
    """Return microseconds since 0001-01-01."""
    return ((as_column(ts) - expr(_ORIGIN)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def time_slot_index(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains ``ts``."""
    return call_function("div", seconds_since_origin(ts), lit(seconds))


def time_bucket(ts: ColumnOrName, minutes: int) -> Column:
    """Floor ``ts`` to a bucket within its hour: with 10 minutes, 10:09 becomes 10:00 and 10:10 is unchanged."""
    if not 1 <= minutes <= 60:
        raise ValueError("a bucket spans 1 to 60 minutes")
    seconds = seconds_since_origin(ts)
    return expr(_ORIGIN) + (seconds - seconds % 3600 % (60 * minutes)) * expr(
        "INTERVAL '1' SECOND"
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date formatted like ``2 May 2008``. Return null for other formats and invalid dates."""
    month = find_in_set(lower(substring(text, -8, 3)), lit(_MONTH_NAMES)).cast("string")
    iso_text = concat_ws(
        "-", substring(text, -4, 4), month, substring_index(text, " ", 1)
    )
    return when(as_column(text).rlike(_DAY_MONTH_YEAR), iso_text.try_cast("date"))
