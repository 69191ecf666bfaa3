"""Parsing and feature expressions for times of day in unpadded ``H:M`` format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgrid.functions.values import is_one_of
from demandgrid.settings import EVENING_RUSH_HOURS, MORNING_RUSH_HOURS

HOURS_PER_DAY = 24
SLOT_MINUTES = 15
SLOTS_PER_DAY = 96

# Canonical time strings expected in the input.
QUARTER_HOURS = tuple(
    f"{hour}:{minute}"
    for hour in range(HOURS_PER_DAY)
    for minute in range(0, 60, SLOT_MINUTES)
)

# Two colon-separated integers. Anything after a second colon is ignored.
_PARSEABLE_TIME_PATTERN = r"\A\s*[+-]?[0-9]{1,9}\s*:\s*[+-]?[0-9]{1,9}\s*(?::|\z)"
_RUSH_HOURS = [
    h
    for first, last in (MORNING_RUSH_HOURS, EVENING_RUSH_HOURS)
    for h in range(first, last + 1)
]


def is_quarter_hour(time_col: str) -> Column:
    """Return whether ``time_col`` is one of ``QUARTER_HOURS``."""
    return is_one_of(time_col, QUARTER_HOURS)


def _is_parseable(time_col: str) -> Column:
    # Fast path: nearly all values pass the IN check, which is much cheaper than the regex.
    return is_quarter_hour(time_col) | F.col(time_col).rlike(_PARSEABLE_TIME_PATTERN)


def parse_hour_and_minute(time_col: str) -> tuple[Column, Column]:
    """Return the hour and minute of ``time_col``, which must be parseable."""
    minute = F.substring_index(F.substring_index(time_col, ":", 2), ":", -1)
    return F.substring_index(time_col, ":", 1).try_cast("int"), minute.try_cast("int")


def extract_hour(time_col: str, default: int | None = None) -> Column:
    """Return the hour without range validation, or ``default`` if the time is unparseable."""
    return F.when(
        _is_parseable(time_col), parse_hour_and_minute(time_col)[0]
    ).otherwise(default)


def extract_minute(time_col: str, default: int | None = None) -> Column:
    """Return the minute without range validation, or ``default`` if the time is unparseable."""
    return F.when(
        _is_parseable(time_col), parse_hour_and_minute(time_col)[1]
    ).otherwise(default)


def is_valid_time(time_col: str) -> Column:
    """Return whether ``time_col`` is parseable and its hour and minute are in range."""
    hour, minute = parse_hour_and_minute(time_col)
    in_range = hour.between(0, HOURS_PER_DAY - 1) & minute.between(0, 59)
    return is_quarter_hour(time_col) | (
        F.col(time_col).rlike(_PARSEABLE_TIME_PATTERN) & in_range
    )


def time_slot(hour: Column, minute: Column) -> Column:
    """Return the zero-based index of the 15-minute slot within the day."""
    return ((hour * 60 + minute) / SLOT_MINUTES).cast("int")


def fractional_hour(hour: Column, minute: Column) -> Column:
    """Return the time as fractional hours since midnight."""
    return hour + minute / 60


def is_rush_hour(hour: Column) -> Column:
    """Return whether the hour falls in the morning or evening rush period."""
    return hour.isin(_RUSH_HOURS)
