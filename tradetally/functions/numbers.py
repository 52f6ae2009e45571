"""Exact number parsing and small numeric helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetally.schemas import AMOUNT, LONG

_MANTISSA = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_WITHOUT_EXPONENT = rf"{_MANTISSA} *\z"
_WITH_EXPONENT = rf"{_MANTISSA}[eE][+-]?\d+ *\z"
_ZERO_WITH_EXPONENT = r"\A[^1-9eE]*+[eE]"


def number(text: Column) -> Column:
    """Parse a decimal at full precision and round to nine decimal places, half away from zero.

    Return null unless the text is an optional sign, ASCII digits with an optional decimal point and an optional
    exponent, with a magnitude below 10^29. Leading and trailing spaces are ignored.
    """
    parsed = text.try_cast(AMOUNT)
    exponent = F.substring_index(F.translate(text, "E", "e"), "e", -1).try_cast(
        "double"
    )
    # Spark's cast rejects zero with a large exponent, and computes the full power of ten to round a tiny number.
    rounds_to_zero = text.rlike(_ZERO_WITH_EXPONENT) | (
        exponent + F.length(text) < -AMOUNT.scale
    )
    scientific = F.when(rounds_to_zero, F.lit(0).cast(AMOUNT)).otherwise(parsed)
    return F.when(text.rlike(_WITHOUT_EXPONENT), parsed).when(
        text.rlike(_WITH_EXPONENT), scientific
    )


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Return null otherwise; spaces are not allowed."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(LONG))


def is_positive_finite(value: Column) -> Column:
    """Check for a positive, finite value. Spark orders NaN above infinity, so the upper bound excludes both."""
    return (value > 0) & (value < math.inf)


def sorted_array_median(values: Column) -> Column:
    """Return the median of an ascending array, or null if empty. For even sizes, average the two middle values."""
    size = F.size(values)
    low = F.get(values, F.shiftright(size - 1, 1))
    high = F.get(values, F.shiftright(size, 1))
    return low / 2 + high / 2
