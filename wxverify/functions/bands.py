"""Map colour bands and difference-map levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges of the verification maps (values are [lower, upper) bands).
TMAX_EDGES = [15 + 2.5 * i for i in range(11)]          # 15, 17.5, ..., 40 °C
TMAX_DIFF_EDGES = [float(v) for v in range(-10, 11)]     # -10, -9, ..., 10 °C
PRECIP_EDGES = [0.0, 5.0, 10.0, 20.0, 30.0, 40.0, 50.0, 70.0, 90.0, 120.0, 150.0, 200.0, 250.0]  # mm
DIFF_STEP = 10
MIN_DIFF_SCALE = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(value, edges) -> Column:
    """Number of edges <= value, so 0 is below range; NULL for a NULL value.

    ``edges`` is a Python list or an array Column.
    """
    v = _col(value)
    arr = F.array(*[F.lit(float(e)) for e in edges]) if isinstance(edges, (list, tuple)) else edges
    count = F.size(F.filter(arr.cast("array<double>"), lambda e: e <= v))
    return F.when(v.isNotNull(), count.cast("int"))


def round_half_even_tens(c) -> Column:
    """Round to the nearest multiple of 10, exact halves to the even multiple, as bigint."""
    return F.bround(_col(c), -1).cast("bigint")


def symmetric_levels(rounded) -> Column:
    """Integer edges -v, -v+10, ..., v with v = max(rounded, 10); NULL stays NULL."""
    r = _col(rounded).cast("bigint")
    v = F.greatest(r, F.lit(MIN_DIFF_SCALE).cast("bigint"))
    return F.when(r.isNotNull(), F.sequence(-v, v, F.lit(DIFF_STEP).cast("bigint")))
