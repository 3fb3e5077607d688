"""Predicates and conversions for doubles, which may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnotnull, lit, pmod, when

# Number format used in reports: digits with an optional sign, decimal point and exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Air temperatures whose absolute value exceeds this limit are sensor faults or sentinel values such as -999.9.
PLAUSIBLE_CELSIUS = 60


def is_number(value: Column | str) -> Column:
    """Return true unless the value is null or NaN; never null."""
    return isnotnull(value) & ~isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def is_plausible(temperature: Column | str) -> Column:
    """Return true for a plausible air temperature, false for out-of-range values and NaN, and null for null."""
    return F.abs(temperature) <= PLAUSIBLE_CELSIUS


def truncate_to_whole(value: Column) -> Column:
    """Truncate toward zero, returning null for non-finite values. The result stays a double, so it cannot overflow."""
    return when(is_finite(value), value - value % 1)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer value down to a multiple of `step`."""
    return value - pmod(value, lit(step))
