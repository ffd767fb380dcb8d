"""Property tests against brute force, on random polygons, axes and points generated for the tests."""

import math

from hypothesis import given, settings, strategies as st

from wxverify.operators import nearest, spatial
from wxverify.schemas import REGIONS


def even_odd(px, py, ring):
    inside, on_edge = False, False
    n = len(ring)
    for k in range(n):
        (x1, y1), (x2, y2) = ring[k], ring[(k + 1) % n]
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
        if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                and min(y1, y2) <= py <= max(y1, y2):
            on_edge = True
    return inside and not on_edge


star = st.lists(st.integers(min_value=2, max_value=12), min_size=5, max_size=12)
points = st.lists(st.tuples(st.integers(-16, 16), st.integers(-16, 16)), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(radii=star, pts=points, reverse=st.booleans())
def test_point_in_polygon_matches_brute_force(spark, radii, pts, reverse):
    n = len(radii)
    ring = [(round(r * math.cos(2 * math.pi * k / n), 3), round(r * math.sin(2 * math.pi * k / n), 3))
            for k, r in enumerate(radii)]
    if reverse:
        ring = ring[::-1]
    regions = spark.createDataFrame([(1, "X", "p", "P", 0, k, float(x), float(y)) for k, (x, y) in enumerate(ring)],
                                    REGIONS)
    stations = spark.createDataFrame([(f"s{i}", float(x) / 2, float(y) / 2) for i, (x, y) in enumerate(pts)],
                                     "station string, longitude double, latitude double")
    got = {r["station"].lstrip("0") for r in spatial.join_points_in_polygons(stations, regions).collect()}
    want = {f"s{i}" for i, (x, y) in enumerate(pts) if even_odd(x / 2, y / 2, ring)}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(axis=st.lists(st.integers(-40, 40), min_size=1, max_size=12, unique=True),
       pts=st.lists(st.integers(-200, 200), min_size=1, max_size=20))
def test_nearest_axis_matches_brute_force(spark, axis, pts):
    grid = spark.createDataFrame([("m", v / 4, v / 4) for v in axis], "model string, latitude double, longitude double")
    stations = spark.createDataFrame([(f"p{i}", p / 8, -p / 8) for i, p in enumerate(pts)],
                                     "k string, latitude double, longitude double")
    got = {r["k"]: (r["node_latitude"], r["node_longitude"])
           for r in nearest.nearest_nodes(stations, grid, ["model"], ["k"]).collect()}
    values = sorted(v / 4 for v in axis)

    def best(p):
        return min(values, key=lambda v: (abs(p - v), -v))

    assert got == {f"p{i}": (best(p / 8), best(-p / 8)) for i, p in enumerate(pts)}
