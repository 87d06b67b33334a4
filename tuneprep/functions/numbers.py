"""Arithmetic column expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative count using integer division, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def floor_to_multiple(value: Column, unit: int) -> Column:
    """Round ``value`` down to a multiple of ``unit``."""
    return value - pmod(value, lit(unit))


def ceil_to_multiple(value: Column, unit: int) -> Column:
    """Round ``value`` up to a multiple of ``unit``."""
    return -floor_to_multiple(-value.cast("long"), unit)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))
