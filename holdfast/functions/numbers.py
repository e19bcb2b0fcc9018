"""Numeric parsing, cleaning and comparison.

Spark sorts NaN above every number and propagates it through sums, so NaN and infinity become null as early as possible.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName, col

# Stricter than a cast, which also accepts Java's "12.5d", hexadecimal floats, "NaN" and "inf".
_DECIMAL = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Compare thresholds at this precision so that floating-point summation order cannot change the result.
COMPARISON_DECIMALS = 9


def finite_or_null(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinity with null."""
    value = col(number).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal such as ``-1.5``, ``.5``, ``240.`` or ``+1.2E3``; return null for other text."""
    text = col(text)
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer such as ``-2`` or ``2.0`` (as some tools export nullable integers); otherwise return null."""
    return F.regexp_extract(col(text), r"^\s*+([+-]?\d++)(?:\.0*+)?\s*+\z", 1).try_cast(
        "bigint"
    )


def or_default(setting: ColumnOrName, default: float) -> Column:
    """Return a numeric setting, falling back to the default where it is null or NaN."""
    return F.coalesce(F.nanvl(setting, F.lit(None)), F.lit(float(default)))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp the number to the range ``[low, high]``. Null maps to ``low``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_for_comparison(number: ColumnOrName) -> Column:
    return F.round(number, COMPARISON_DECIMALS)


def exceeds(number: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether the number is strictly above the threshold. Return false for null."""
    return F.coalesce(round_for_comparison(number) > threshold, F.lit(False))


def hash_fraction(key: ColumnOrName, salt: str) -> Column:
    """Hash the salted key to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 11) / 2.0**53


def moments(number: ColumnOrName) -> list[Column]:
    """Return the aggregates ``n_values``, ``mean_value`` and ``deviation`` (population standard deviation).

    Merging partial aggregates introduces rounding error even when all values are equal. Dividing by the resulting
    deviation would amplify that error, so constant columns are detected by comparing min and max.
    """
    value = col(number)
    min_value = F.min(value)
    is_constant = min_value == F.max(value)
    return [
        F.count(value).alias("n_values"),
        F.when(is_constant, min_value).otherwise(F.avg(value)).alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)).alias("deviation"),
    ]
