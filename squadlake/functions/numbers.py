"""Numeric helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``. A null value yields ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def signed_log(value: Column) -> Column:
    """Compute the inverse hyperbolic sine: linear near 0, logarithmic for large magnitudes.

    Spark's built-in ``asinh`` returns negative infinity for large negative numbers.
    """
    return F.signum(value) * F.log(F.abs(value.cast("double")) + F.hypot(value, 1.0))
