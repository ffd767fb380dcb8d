"""Polygons as vertex tables, and point-in-polygon joins without a geometry library.

A province is the even-odd union of its rings: lakes are holes and islands
extra parts.  Each ring closes implicitly.  Edges are keyed by latitude band
and longitude cell, so the join from points to edges is an equi-join followed
by a ray-crossing count per (point, province) group; no point is ever paired
with every polygon.

A point's ray runs east, so an edge can matter to a point only if the edge
straddles the point's latitude (same band) and reaches east of it, and only
points east of the province's western limit can be inside it.  Each edge is
therefore copied into the longitude cells from its province's western cell
to the cell of its own eastern end; a point meets just those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.ids import pad_station

REGION_ATTRS = ["region_id", "admin", "name", "name_en"]
DEFAULT_BAND_DEG = 0.5
DEFAULT_CELL_DEG = 1.0


def filter_country(regions: DataFrame, country: str) -> DataFrame:
    """Vertex rows of the provinces whose ``admin`` equals the country exactly."""
    return regions.where(F.col("admin") == F.lit(country))


def region_bounds(regions: DataFrame) -> DataFrame:
    """Bounding box of every vertex of the selected polygons, with the number of provinces."""
    return regions.agg(F.min("longitude").alias("min_longitude"), F.min("latitude").alias("min_latitude"),
                       F.max("longitude").alias("max_longitude"), F.max("latitude").alias("max_latitude"),
                       F.countDistinct("region_id").alias("n_regions"))


def region_attributes(regions: DataFrame) -> DataFrame:
    """One row per province: its country and names, resolved over all its vertex rows.

    A province is identified by ``region_id`` alone; a vertex row with a
    missing name never splits its polygon, and the present value wins.
    """
    return regions.groupBy("region_id").agg(F.max("admin").alias("admin"), F.max("name").alias("name"),
                                            F.max("name_en").alias("name_en"))


def polygon_edges(regions: DataFrame, band_deg: float = DEFAULT_BAND_DEG,
                  cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per ring edge, latitude band it touches and longitude cell whose points it can affect.

    The closing edge runs from the last vertex back to the first; a repeated
    closing vertex only adds a zero-length edge, which never crosses a ray.
    """
    ring = Window.partitionBy("region_id", "ring").orderBy("seq")
    whole_ring = Window.partitionBy("region_id", "ring")
    whole_region = Window.partitionBy("region_id")
    edges = regions.select(
        "region_id", "ring", "seq", F.min("longitude").over(whole_region).alias("region_min_x"),
        F.col("longitude").alias("x1"), F.col("latitude").alias("y1"),
        F.coalesce(F.lead("longitude").over(ring), F.min_by("longitude", "seq").over(whole_ring)).alias("x2"),
        F.coalesce(F.lead("latitude").over(ring), F.min_by("latitude", "seq").over(whole_ring)).alias("y2"))
    band, cell = F.lit(band_deg), F.lit(cell_deg)
    return (edges
            .withColumn("min_x", F.least("x1", "x2")).withColumn("max_x", F.greatest("x1", "x2"))
            .withColumn("min_y", F.least("y1", "y2")).withColumn("max_y", F.greatest("y1", "y2"))
            .withColumn("band", F.explode(F.sequence(F.floor(F.col("min_y") / band), F.floor(F.col("max_y") / band))))
            .withColumn("xcell", F.explode(F.sequence(F.floor(F.col("region_min_x") / cell),
                                                      F.floor(F.col("max_x") / cell))))
            .drop("seq", "region_min_x"))


def _edge_tests(px, py):
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    # The intersection is computed only for straddling edges, which are never horizontal.
    crosses = F.when(straddles, px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)).otherwise(F.lit(False))
    collinear = ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == F.lit(0.0)
    on_edge = collinear & px.between(F.col("min_x"), F.col("max_x")) & py.between(F.col("min_y"), F.col("max_y"))
    return crosses, on_edge


def locate_points(points: DataFrame, regions: DataFrame, key_cols, x_col: str = "longitude", y_col: str = "latitude",
                  band_deg: float = DEFAULT_BAND_DEG, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Per point and candidate province: odd crossing count and whether the point lies on an edge.

    Returns ``key_cols`` plus the region attributes, ``inside`` (odd crossings,
    not on an edge), ``on_edge`` and the point coordinates.
    """
    band, cell = F.lit(band_deg), F.lit(cell_deg)
    edges = polygon_edges(regions, band_deg, cell_deg)
    pts = (points.where(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
           .select(*key_cols, F.col(x_col).alias("_px"), F.col(y_col).alias("_py"))
           .withColumn("band", F.floor(F.col("_py") / band))
           .withColumn("xcell", F.floor(F.col("_px") / cell)))
    px, py = F.col("_px"), F.col("_py")
    candidates = pts.join(edges, ["band", "xcell"], "inner").where(
        (F.col("max_x") >= px) & (F.col("min_y") <= py) & (py <= F.col("max_y")))
    crosses, on_edge = _edge_tests(px, py)
    per_region = (candidates.groupBy(*key_cols, "_px", "_py", "region_id")
                  .agg(F.sum(crosses.cast("int")).alias("crossings"), F.max(on_edge).alias("on_edge")))
    per_region = per_region.join(region_attributes(regions), "region_id", "inner")
    return per_region.select(*key_cols, F.col("_px").alias(x_col), F.col("_py").alias(y_col), *REGION_ATTRS,
                             ((F.col("crossings") % 2 == 1) & ~F.col("on_edge")).alias("inside"),
                             F.col("on_edge"))


def join_points_in_polygons(stations: DataFrame, regions: DataFrame, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """Each station row with every province that strictly contains it (points on an edge are outside)."""
    pts = stations.select(F.col("station").alias("raw_station"), pad_station("station").alias("station"),
                          "latitude", "longitude")
    located = locate_points(pts, regions, ["raw_station", "station"], band_deg=band_deg).where("inside")
    return located.select("station", "latitude", "longitude", "region_id", "admin", "name",
                          F.col("name_en").alias("state"))


def make_points(stations: DataFrame) -> DataFrame:
    """Stations as WGS84 point structs (x = longitude, y = latitude), unprojected."""
    from wxverify.functions.projection import CRS_WGS84, make_point
    return stations.select(pad_station("station").alias("station"), make_point("longitude", "latitude").alias("point"),
                           F.lit(CRS_WGS84).alias("crs"))
