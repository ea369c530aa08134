"""Lenient parsing of slash-separated dates, and weekday helpers."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.strings import PADDING_PATTERN

DateOrder = Literal["mdy", "dmy"]

# Weekday labels used in the trip reports, from Sunday to Saturday.
WEEKDAYS = ("SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT")

# Optional padding, two numbers of one or two digits, and a year from 1600 to 2999.
DATE_PATTERN = rf"\A{PADDING_PATTERN}\d\d?/\d\d?/(?:1[6-9]|2\d)\d\d(?!\d)"


def parse_date(text: Column, order: DateOrder = "mdy") -> Column:
    """Parse the date at the start of the text, or return null. Anything after the year is ignored.

    Out-of-range months and days roll over, so ``2/30/2023`` in ``mdy`` order is 2 March 2023.
    """
    year, month, day = _date_parts(text, order)
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(
        text.rlike(DATE_PATTERN),
        F.date_add(F.add_months(year_start, month - 1), day - 1),
    )


def is_calendar_date(text: Column, order: DateOrder = "mdy") -> Column:
    """Return whether the text parses as a date without rolling over, or null if unparseable."""
    _, month, _ = _date_parts(text, order)
    return F.month(parse_date(text, order)) == month


def weekday_label(date: Column) -> Column:
    """Return the date's label from ``WEEKDAYS``, or an empty string for a null date."""
    return F.coalesce(F.try_element_at(_weekday_labels(), F.dayofweek(date)), F.lit(""))


def weekday_number(label: Column) -> Column:
    """Return the day-of-week number of a label (Sunday is 1), or 0 for an empty label."""
    return F.array_position(_weekday_labels(), label)


def week_start(date: Column) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def _weekday_labels() -> Column:
    return F.lit(list(WEEKDAYS))


def _date_parts(text: Column, order: DateOrder) -> tuple[Column, Column, Column]:
    """Extract the year, month and day from text matching ``DATE_PATTERN``."""
    if order not in ("mdy", "dmy"):
        raise ValueError(f"order must be 'mdy' or 'dmy', not {order!r}")
    first, second, rest = (
        F.substring_index(F.substring_index(text, "/", position), "/", -1)
        for position in (1, 2, 3)
    )
    month, day = (first, second) if order == "mdy" else (second, first)
    return (
        F.substring(rest, 1, 4).try_cast("int"),
        month.try_cast("int"),
        day.try_cast("int"),
    )
