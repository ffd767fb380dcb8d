"""Tiled spline gridding: local fits instead of one over all stations of a group.

The map is cut into square tiles.  A tile whose surroundings hold too many
stations is split into four, again and again.  Each tile's surface is fitted
to the stations in the three-by-three block of tiles around it; where those
are too few, to those in the block around the next larger tile that has
enough.  A grid node takes the surfaces of all tiles whose widened box
contains it, blended with hat weights that fall to zero at the widened edge,
so there are no seams and no node is left out.  The result approximates the
global fit; with one tile covering all stations it equals it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.operators.spline import (DEFAULT_DAMPING, LAYERS, coefficient_arrays, evaluate_blocks, fit_surfaces,
                                       node_blocks)
from wxverify.plans.verification import GRID_LAYERS, require_usable_points, spline_points
from wxverify.session import checkpoint_root

KEYS = ["model", "horizon", "variable"]
TILE = ["level", "ty", "tx"]
SOURCE = ["source_level", "sy", "sx"]
#: Tile sizes are the given one divided by 2 ** level: from 256 times as large down to a 4096th.
COARSEST, FINEST = -8, 12


def _size(tile_deg: float, level: str = "level"):
    return F.lit(tile_deg) / F.pow(F.lit(2.0), F.col(level))


def _on_levels(df: DataFrame, tile_deg: float, first: int, last: int, margin: float = 0.0) -> DataFrame:
    """Each row once per level and tile whose box, widened by ``margin`` tile sizes, holds it."""
    out = df.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last))))
    for name, column in (("ty", "latitude"), ("tx", "longitude")):
        at = F.col(column) / _size(tile_deg)
        out = out.withColumn(name, F.explode(F.sequence(F.floor(at - margin), F.floor(at + margin))))
    return out


def _around(df: DataFrame, y: str = "ty", x: str = "tx") -> DataFrame:
    """Each row once per tile of the three-by-three block around its own."""
    for name in (y, x):
        df = df.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    return df


def choose_tiles(points: DataFrame, nodes: DataFrame, groups, tile_deg: float, min_points: int,
                 max_points: int) -> DataFrame:
    """The tiles of every model, horizon and variable, each with the block that its stations come from."""
    cells = _on_levels(points, tile_deg, COARSEST, FINEST).groupBy(*KEYS, *TILE).agg(F.count("*").alias("n"))
    blocks = _around(cells).groupBy(*KEYS, *TILE).agg(F.sum("n").alias("n")).checkpoint()
    crowded = blocks.where((F.col("n") > max_points) & F.col("level").between(0, FINEST - 1)).select(*KEYS, *TILE)
    quarters = crowded.withColumn("level", F.col("level") + 1)
    for name in ("ty", "tx"):
        quarters = quarters.withColumn(name, F.explode(F.array(2 * F.col(name), 2 * F.col(name) + 1)))
    whole = _on_levels(nodes.select("latitude", "longitude"), tile_deg, 0, 0).select(*TILE).distinct()
    surfaces = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(int(h)).alias("horizon"), F.lit(v).alias("variable"))
                         for m, h in groups for v in LAYERS])
    tiles = (whole.withColumn("g", F.explode(surfaces)).select("g.*", *TILE).unionByName(quarters)
             .join(crowded, [*KEYS, *TILE], "left_anti"))
    larger = tiles.withColumn("source_level", F.explode(F.sequence(F.lit(COARSEST), F.col("level"))))
    times = F.pow(F.lit(2.0), F.col("level") - F.col("source_level"))
    larger = larger.withColumns({"sy": F.floor(F.col("ty") / times), "sx": F.floor(F.col("tx") / times)})
    enough = blocks.where((F.col("n") >= min_points) | (F.col("level") == COARSEST)).select(
        *KEYS, *[F.col(a).alias(b) for a, b in zip(TILE, SOURCE)])
    return (larger.join(enough, [*KEYS, *SOURCE]).groupBy(*KEYS, *TILE)
            .agg(F.max(F.struct(*SOURCE)).alias("source")).select(*KEYS, *TILE, "source.*"))


def tiled_surfaces(summary: DataFrame, nodes: DataFrame, groups, tile_deg: float = 2.0, overlap_deg: float = 1.0,
                   damping: float = DEFAULT_DAMPING, min_points: int = 16, max_points: int = 1000) -> DataFrame:
    """Four blended layers per (model, horizon) group and node, from overlapping tile fits.

    ``min_points`` and ``max_points`` steer the tiles' sizes; every station counts and every node gets a
    value, unless its group has no station with that variable.
    """
    checkpoint_root(summary.sparkSession)
    summary = summary.checkpoint()
    require_usable_points(summary, groups)
    points = spline_points(summary).checkpoint()
    tiles = choose_tiles(points, nodes, groups, tile_deg, min_points, max_points).checkpoint()

    near = _around(tiles.select(*KEYS, *SOURCE).distinct().withColumns(
        {"level": F.col("source_level"), "ty": F.col("sy"), "tx": F.col("sx")}))
    local = _on_levels(points, tile_deg, COARSEST, FINEST).join(near, [*KEYS, *TILE])
    fit = fit_surfaces(local, damping, [*KEYS, *SOURCE])

    margin = overlap_deg / tile_deg
    weight = F.lit(1.0)
    for index, column in (("ty", "latitude"), ("tx", "longitude")):
        away = F.abs(F.col(column) / _size(tile_deg) - F.col(index) - 0.5)
        weight = weight * F.greatest(F.lit(0.0), 1 - away / (0.5 + margin))
    shares = (_on_levels(nodes, tile_deg, 0, FINEST, margin).join(tiles, TILE)
              .groupBy(*KEYS, *SOURCE, "iy", "ix", "latitude", "longitude").agg(F.sum(weight).alias("w"))
              .where(F.col("w") > 0).checkpoint())
    keys = [*KEYS, *SOURCE]
    evaluated = evaluate_blocks(node_blocks(shares, keys), coefficient_arrays(fit, keys), keys, keys)
    values = evaluated.drop("latitude", "longitude").join(shares, [*keys, "iy", "ix"])

    def blend(variable: str, which: str):
        own = F.col("variable") == variable
        return F.sum(F.when(own, F.col("w") * F.col(which))) / F.sum(F.when(own, F.col("w")))

    layers = values.groupBy("model", "horizon", "iy", "ix").agg(
        blend("tmax", "value_observed").alias("tmax"), blend("tmax", "value_modelled").alias("model_tmax"),
        blend("precipitation", "value_observed").alias("precipitation"),
        blend("precipitation", "value_modelled").alias("model_precipitation"))
    group_array = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(int(h)).alias("horizon")) for m, h in groups])
    per_group = nodes.withColumn("g", F.explode(group_array)).select("g.model", "g.horizon", "iy", "ix",
                                                                      "latitude", "longitude")
    return per_group.join(layers, ["model", "horizon", "iy", "ix"], "left").select(
        "model", "horizon", "iy", "ix", "latitude", "longitude", *GRID_LAYERS)
