"""Strict number parsing on top of Spark's more lenient casts, and exact integer sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.strings import PADDING_PATTERN, is_trimmed

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

TIE_DECIMALS = 9
UINT32_RANGE = 1 << 32


def parse_integer(text: Column, padded: bool = False) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, or return null if invalid."""
    # The only extra characters the cast accepts are padding and DEL, so no regex is needed.
    has_no_del = ~text.contains("\N{DELETE}")
    return F.when(
        has_no_del if padded else has_no_del & is_trimmed(text), text.try_cast("bigint")
    )


def parse_decimal(text: Column, padded: bool = False) -> Column:
    """Parse a finite double, or return null if invalid (e.g. ``NaN``, ``0x1p3`` or ``1d``)."""
    padding = PADDING_PATTERN if padded else ""
    is_decimal = text.rlike(rf"\A{padding}{DECIMAL_PATTERN}{padding}\z")
    number = F.when(is_decimal, text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def exact_sum(integer: Column) -> Column:
    """Sum 64-bit integers, failing if the final total overflows but not if a running total would.

    The high and low 32 bits are summed separately, which is much cheaper than summing decimals.
    Both halves keep the value's sign, so either sum can overflow only after two billion values of
    at least ten digits.
    """
    high_sum = F.sum(F.call_function("div", integer, F.lit(UINT32_RANGE)))
    low_sum = F.sum(integer % UINT32_RANGE)
    total = (high_sum.cast("decimal(20,0)") * UINT32_RANGE + low_sum).cast("bigint")
    return F.when(high_sum == 0, low_sum).otherwise(total)


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def round_for_ranking(score: Column | str) -> Column:
    """Round a score for ranking so that floating-point summation order cannot break ties."""
    return F.round(score, TIE_DECIMALS)
