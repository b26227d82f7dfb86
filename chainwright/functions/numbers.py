"""Helpers for cleaning and parsing numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, signum, when

from chainwright.settings import METRIC_DECIMALS

# Decimal or scientific notation. A plain cast would also accept "nan", "1d" and hexadecimal.
NUMBER_PATTERN = r"^ *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Doubles at or above this magnitude have no fractional part to round.
DOUBLE_INTEGER_THRESHOLD = 2.0**52


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when((value > 0) & (value < math.inf), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, allowing surrounding spaces. Return null if invalid."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def rounded(value: Column, decimals: int = METRIC_DECIMALS) -> Column:
    """Round to ``decimals`` places, with ties rounded away from zero.

    Spark's built-in ``round`` converts via a decimal string, which would dominate a metric's cost.
    """
    scale = 10.0**decimals
    scaled_abs = F.abs(value) * scale
    nearest = signum(value) * floor(scaled_abs + 0.5) / scale
    return when(scaled_abs < DOUBLE_INTEGER_THRESHOLD, nearest).otherwise(value)


def total(value: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
