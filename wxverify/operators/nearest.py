"""Nearest-node lookup, chosen separately per axis of a rectilinear forecast grid.

For each group (model and run) the distinct values of an axis are sorted and
each value owns the half-open interval between the midpoints to its
neighbours, so equal distance goes to the larger value and points beyond the
axis take the end value.  Intervals are cut into fixed-width buckets and
points equi-join on their bucket; no station is compared with every node.
The interval table is small (axis values times runs) and Spark broadcasts it
when its measured size is under the broadcast threshold (AQE re-plans the join
from runtime statistics); otherwise it stays a partitioned join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.ids import pad_station

DEFAULT_BUCKET_DEG = 1.0
AXIS_LIMIT = 360.0


def axis_intervals(grid_rows: DataFrame, group_cols, bucket_deg: float = DEFAULT_BUCKET_DEG) -> DataFrame:
    """Per group, axis ('latitude' or 'longitude') and axis value: its ``[lo, hi)`` interval and buckets.

    Both axes go through one distinct and one window pass; an open end has a
    NULL bound and covers every bucket up to the coordinate limit.
    """
    axes = F.explode(F.array(F.struct(F.lit("latitude").alias("axis"), F.col("latitude").alias("value")),
                             F.struct(F.lit("longitude").alias("axis"), F.col("longitude").alias("value"))))
    vals = (grid_rows.select(*group_cols, axes.alias("a")).select(*group_cols, "a.axis", "a.value")
            .where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy(*group_cols, "axis").orderBy("value")
    lo = (F.lag("value").over(w) + F.col("value")) / F.lit(2.0)
    hi = (F.col("value") + F.lead("value").over(w)) / F.lit(2.0)
    b = F.lit(bucket_deg)
    iv = vals.select(*group_cols, "axis", "value", lo.alias("lo"), hi.alias("hi"))
    first_bucket = F.floor(F.coalesce(F.col("lo"), F.lit(-AXIS_LIMIT)) / b)
    last_bucket = F.floor(F.coalesce(F.col("hi"), F.lit(AXIS_LIMIT)) / b)
    return iv.withColumn("bucket", F.explode(F.sequence(first_bucket, last_bucket)))


def nearest_nodes(points: DataFrame, grid_rows: DataFrame, group_cols, key_cols,
                  bucket_deg: float = DEFAULT_BUCKET_DEG) -> DataFrame:
    """Per group and point: ``node_latitude`` and ``node_longitude`` chosen independently per axis.

    ``points`` carries ``key_cols`` plus ``latitude`` and ``longitude``;
    ``grid_rows`` carries ``group_cols`` plus ``latitude`` and ``longitude``.
    Each point meets the latitude intervals through its bucket, then the
    longitude intervals of the same group.  It lies in one interval of each
    axis, so the rows need no grouping and pass through without being held.
    """
    keys = list(key_cols) + [c for c in ("latitude", "longitude") if c not in key_cols]
    intervals = axis_intervals(grid_rows, group_cols, bucket_deg)
    found = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*keys).distinct()
    found = found.repartition(found.sparkSession.sparkContext.defaultParallelism, *keys)
    on = ["bucket"]
    for axis in ("latitude", "longitude"):
        p = F.col(axis)
        own = intervals.where(F.col("axis") == axis).select(*group_cols, "bucket", "lo", "hi", F.col("value").alias(f"node_{axis}"))
        bucket = F.floor(F.least(F.greatest(p, F.lit(-AXIS_LIMIT)), F.lit(AXIS_LIMIT)) / F.lit(bucket_deg))
        found = found.withColumn("bucket", bucket).join(own, on).where(
            (F.col("lo").isNull() | (p >= F.col("lo"))) & (F.col("hi").isNull() | (p < F.col("hi")))).drop("bucket", "lo", "hi")
        on = [*group_cols, "bucket"]
    return found.select(*group_cols, *keys, "node_latitude", "node_longitude")


def station_points(stations: DataFrame) -> DataFrame:
    """Station rows with both coordinates, keyed by their stored id, with the padded id."""
    return (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(F.col("station").alias("raw_station"), pad_station("station").alias("station"),
                    "latitude", "longitude"))


def join_nearest_grid(stations: DataFrame, forecast: DataFrame, bucket_deg: float = DEFAULT_BUCKET_DEG) -> DataFrame:
    """Per model, run and station row: the nearest node per axis and the larger axis distance in degrees."""
    pts = station_points(stations)
    nodes = nearest_nodes(pts, forecast.select("model", "run_datetime", "latitude", "longitude"),
                          ["model", "run_datetime"], ["raw_station", "station", "latitude", "longitude"], bucket_deg)
    distance = F.greatest(F.abs(F.col("latitude") - F.col("node_latitude")),
                          F.abs(F.col("longitude") - F.col("node_longitude")))
    return nodes.select("model", "run_datetime", "station", "latitude", "longitude", "node_latitude",
                        "node_longitude", distance.alias("distance_deg"))


def stations_off_grid(nearest: DataFrame, tolerance_deg: float = 0.5) -> DataFrame:
    """Station-node assignments farther than the tolerance, where sampling clamps to the grid edge."""
    return nearest.where(F.col("distance_deg") > F.lit(tolerance_deg)).select(
        "model", "run_datetime", "station", "latitude", "longitude", "node_latitude", "node_longitude", "distance_deg")
