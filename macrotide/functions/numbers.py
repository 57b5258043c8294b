"""Missing-value handling and rounding for floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Preserves all meaningful digits while masking floating-point error caused by summation order.
DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Return whether a value is finite and greater than zero. Spark orders NaN above infinity."""
    return (value > 0) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def rounded(value: Column, decimals: int = DECIMALS) -> Column:
    """Round half away from zero, so that floating-point noise does not affect threshold checks."""
    return F.round(value, decimals)


def percent_change(ratio: Column) -> Column:
    """Convert a ratio (later value / earlier value) to a percentage change."""
    return 100 * (ratio - 1)


def log_volume(volume: Column) -> Column:
    """Return the base-10 logarithm of a volume, or null if the volume is not positive."""
    return F.when(volume > 0, F.log10(volume))
