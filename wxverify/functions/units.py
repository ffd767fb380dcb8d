"""Unit conversions, applied as JVM column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
MM_PER_INCH = 25.4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(c) -> Column:
    """(°F - 32) * 5 / 9 in double precision; NULL stays NULL."""
    return (_col(c).cast("double") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def inches_to_mm(c) -> Column:
    """Inches times 25.4 in double precision."""
    return _col(c).cast("double") * F.lit(MM_PER_INCH)


def kelvin_to_celsius(c) -> Column:
    """Kelvin minus 273.15; NaN counts as missing and gives NULL."""
    return nan_to_null(c) - F.lit(KELVIN_OFFSET)


def nan_to_null(c) -> Column:
    """Floating NaN becomes NULL, because Spark's isNull misses NaN and max returns it."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)
