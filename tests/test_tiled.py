"""Tiled gridding: one tile covering every station reproduces the global fit; small tiles stay close."""

import numpy as np

from wxverify import jobs
from wxverify.jobs import Tables
from wxverify.plans import verification
from wxverify.plans.tiled import choose_tiles, tiled_surfaces


def test_single_tile_equals_global_fit(spark, sf001):
    s = jobs.DEFAULT
    summary = jobs.verification_sweep_summary(spark, sf001).where("horizon IN (1, 5)")
    nodes = verification.clipped_nodes(Tables(spark, sf001).regions(), s.country, s.grid)
    groups = [(m, h) for m in s.models for h in (1, 5)]
    want = verification.grid_surfaces(summary, nodes, groups).grid.toPandas()
    got = tiled_surfaces(summary, nodes, groups, tile_deg=1000.0, overlap_deg=1.0).toPandas()
    keys = ["model", "horizon", "iy", "ix"]
    merged = want.merge(got, on=keys, suffixes=("_g", "_t"))
    assert len(merged) == len(want) == len(got)
    for layer in verification.GRID_LAYERS:
        np.testing.assert_allclose(merged[f"{layer}_t"], merged[f"{layer}_g"], rtol=1e-6, atol=1e-6)


def test_small_tiles_cover_every_node(spark, sf001):
    s = jobs.DEFAULT
    summary = jobs.verification_sweep_summary(spark, sf001).where("horizon = 5")
    nodes = verification.clipped_nodes(Tables(spark, sf001).regions(), s.country, s.grid)
    got = tiled_surfaces(summary, nodes, [("GFS", 5)], tile_deg=2.0, overlap_deg=1.0).toPandas()
    assert len(got) == nodes.count()
    assert got[verification.GRID_LAYERS].notna().all(axis=None)


def test_crowded_tiles_split_and_keep_every_station(spark, sf001):
    s = jobs.DEFAULT
    summary = jobs.verification_sweep_summary(spark, sf001).where("model = 'GFS' AND horizon = 5").checkpoint()
    nodes = verification.clipped_nodes(Tables(spark, sf001).regions(), s.country, s.grid)
    tiles = choose_tiles(verification.spline_points(summary), nodes, [("GFS", 5)], 2.0, 4, 10).toPandas()
    assert tiles["level"].max() > 0 and not tiles.duplicated(["variable", "level", "ty", "tx"]).any()
    got = tiled_surfaces(summary, nodes, [("GFS", 5)], min_points=4, max_points=10).toPandas()
    assert got[verification.GRID_LAYERS].notna().all(axis=None)
