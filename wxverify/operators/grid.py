"""Regular grids and clipping them to polygons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.operators.spatial import DEFAULT_BAND_DEG, locate_points


@dataclass(frozen=True)
class GridSpec:
    """A rectilinear grid; both ends are nodes and the spacing adjusts to fit."""
    west: float
    east: float
    south: float
    north: float
    spacing: float

    @property
    def nx(self) -> int:
        return int(round((self.east - self.west) / self.spacing)) + 1

    @property
    def ny(self) -> int:
        return int(round((self.north - self.south) / self.spacing)) + 1


def _axis(index, start: float, stop: float, n: int):
    step = (stop - start) / (n - 1) if n > 1 else 0.0
    value = F.lit(start) + index.cast("double") * F.lit(step)
    return F.when(index == F.lit(n - 1), F.lit(float(stop))).otherwise(value) if n > 1 else F.lit(float(start))


def regular_grid(spark: SparkSession, spec: GridSpec) -> DataFrame:
    """Nodes ``(iy, ix, latitude, longitude)``; coordinates come from integer indices, evenly spaced."""
    nx, ny = spec.nx, spec.ny
    ids = spark.range(nx * ny)
    iy = (F.col("id") / F.lit(nx)).cast("int")
    ix = (F.col("id") % F.lit(nx)).cast("int")
    nodes = ids.select(iy.alias("iy"), ix.alias("ix"))
    return nodes.select("iy", "ix", _axis(F.col("iy"), spec.south, spec.north, ny).alias("latitude"),
                        _axis(F.col("ix"), spec.west, spec.east, nx).alias("longitude"))


def grid_nodes_by_region(nodes: DataFrame, regions: DataFrame, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """Each node with every province that contains it or has it on an edge or vertex."""
    located = locate_points(nodes, regions, ["iy", "ix"], band_deg=band_deg)
    return located.where(F.col("inside") | F.col("on_edge")).select(
        "iy", "ix", "latitude", "longitude", "region_id", F.col("name_en").alias("state"))


def clip_grid(nodes: DataFrame, regions: DataFrame, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """Nodes inside or on the border of any given province, each once."""
    labelled = grid_nodes_by_region(nodes, regions, band_deg)
    return labelled.select("iy", "ix").distinct().join(nodes, ["iy", "ix"]).select("iy", "ix", "latitude", "longitude")
