"""Parsers for hour codes in yyMMddHH or yyyyMMddHH format.

Timestamps use ``timestamp_ntz``, so the session time zone and DST gaps cannot shift them.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (start, width) of the year, month, day and hour in a ten-digit code.
_CODE_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2))
_TEN_DIGITS = r"\A[0-9]{10}\z"


def hour_start(code: Column) -> Column:
    """Parse an hour code as a timestamp, or return null if the date or hour (0-23) is invalid.

    The code is zero-padded or truncated to ten characters. Years below 100 are offset by 2000.
    """
    digits = F.lpad(code, 10, "0")
    year, month, day, hour = (
        digits.substr(start, width).try_cast("int") for start, width in _CODE_PARTS
    )
    full_year = year + F.when(digits.startswith("00"), 2000).otherwise(0)
    zero = F.lit(0)
    timestamp = F.try_make_timestamp_ntz(full_year, month, day, hour, zero, zero)
    return F.when(digits.rlike(_TEN_DIGITS), timestamp)


def hour_start_sql(code: str) -> str:
    """Return ``hour_start`` as SQL, for statements that are saved and run without this library."""
    digits = f"lpad({code}, 10, '0')"
    year, month, day, hour = (
        f"try_cast(substr({digits}, {start}, {width}) AS int)"
        for start, width in _CODE_PARTS
    )
    full_year = f"{year} + if(startswith({digits}, '00'), 2000, 0)"
    timestamp = f"try_make_timestamp_ntz({full_year}, {month}, {day}, {hour}, 0, 0)"
    return f"CASE WHEN {digits} RLIKE r'{_TEN_DIGITS}' THEN {timestamp} END"


def hour_code_to_date(code: Column) -> Column:
    """Parse an hour code as a date, or return null if any part of the code is invalid."""
    return hour_start(code).cast("date")


def weekday(timestamp: Column, monday_first: bool = False) -> Column:
    """Return the day of the week (1-7), starting on Sunday or, optionally, Monday (ISO 8601)."""
    return F.weekday(timestamp) + 1 if monday_first else F.dayofweek(timestamp)


def unchecked_hour(code: Column) -> Column:
    """Return the code modulo 100 without date validation, or null unless it has 1-18 digits."""
    return F.when(
        code.rlike(r"\A *[0-9]{1,18} *\z"), code.try_cast("bigint") % 100
    ).cast("int")


def floor_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def is_on_days(timestamp: Column, days: Collection[date]) -> Column:
    """Return whether a ``timestamp_ntz`` falls in ``days``. Range bounds enable file skipping."""
    start, end = (
        F.lit(str(day)).cast("timestamp_ntz")
        for day in (min(days), max(days) + timedelta(days=1))
    )
    matches_day = timestamp.cast("date").isin(
        [F.lit(str(day)).cast("date") for day in days]
    )
    return (timestamp >= start) & (timestamp < end) & matches_day
