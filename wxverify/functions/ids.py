"""Station identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_ID_WIDTH = 11


def pad_station(c, width: int = STATION_ID_WIDTH) -> Column:
    """Zero-pad a station id on the left to ``width`` characters, never truncating.

    Plain ``lpad`` cuts longer values, so ids at or over the width pass through.
    NULL stays NULL, so a missing id never matches another station.
    """
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))
