"""Arithmetic and numeric casts."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnan, sqrt, when

from tallyfit.functions.columns import quoted
from tallyfit.functions.text import is_full_match

INT32_RANGE = (-(2**31), 2**31 - 1)

INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d++)?+(?:[eE]{INTEGER_PATTERN})?+"


def to_int32(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is not an integer or is out of range."""
    # A failed cast costs an exception per row, so check for the common failures first.
    long_value = when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))
    return when(long_value.between(*INT32_RANGE), long_value).cast("int")


def real_sqrt(value: Column) -> Column:
    """Return the square root, with null instead of NaN for negative values."""
    return when(value >= 0, sqrt(value))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def weighted_sum(weights: Mapping[str, float], offset: float = 0.0) -> Column:
    """Return ``offset`` plus the weighted sum of the named columns, or null if any of them is null."""
    products = [
        f"{float(weight)!r}D * double({quoted(name)})"
        for name, weight in weights.items()
    ]
    return expr(" + ".join([f"{float(offset)!r}D", *products]))


def yes_if_above(value: Column, threshold: float) -> Column:
    """Return ``Yes`` if the value is strictly above the threshold, otherwise ``No`` (including for null and NaN)."""
    return when((value > threshold) & ~isnan(value), "Yes").otherwise("No")
