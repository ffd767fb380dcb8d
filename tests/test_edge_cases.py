"""Hand-built cases for the operators' edge behaviour (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxverify.functions import bands, dates
from wxverify.functions.ids import pad_station
from wxverify.operators import cube, grid, nearest, observations as obs, spatial
from wxverify.plans import verification
from wxverify.schemas import OBSERVATIONS_RAW, REGIONS

D = dt.date(2024, 6, 5)


def raw(spark, rows):
    full = [(r.get("date", D), r.get("id", i), "2024-06", r.get("p"), r.get("station", "123"), r.get("tmax"),
             r.get("tmin")) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, OBSERVATIONS_RAW)


def test_daily_rollup_converts_after_aggregating(spark):
    df = raw(spark, [dict(tmax=50.0, tmin=30.0, p=0.5), dict(tmax=68.0, tmin=9999.9, p=0.25, station="00000000123")])
    out = obs.daily_observations(df).collect()
    assert len(out) == 1
    row = out[0]
    assert row["station"] == "00000000123"
    assert row["temperature_maximum"] == pytest.approx(20.0)
    assert row["temperature_minimum"] == pytest.approx((30.0 - 32) * 5 / 9)
    assert row["precipitation"] == pytest.approx(19.05)


def test_sentinel_or_null_drops_the_whole_row(spark):
    df = raw(spark, [dict(tmax=9999.9, p=0.1), dict(tmax=None, p=0.1), dict(tmax=50.0, p=99.9),
                     dict(tmax=50.0, p=None), dict(tmax=50.0, p=0.0, tmin=9999.9)])
    kept = obs.filter_valid_observations(df).collect()
    assert len(kept) == 1 and kept[0]["temperature_minimum"] is None


def test_repeated_rows_add_up(spark):
    df = raw(spark, [dict(id=1, tmax=50.0, p=0.1), dict(id=1, tmax=50.0, p=0.1)])
    assert obs.daily_observations(df).first()["precipitation"] == pytest.approx(2 * 0.1 * 25.4)


def test_pad_station_never_truncates(spark):
    df = spark.createDataFrame([("123",), ("123456789012",), (None,)], "s string")
    assert [r[0] for r in df.select(pad_station("s")).collect()] == ["00000000123", "123456789012", None]


def test_doy_to_date_rolls_366_over(spark):
    df = spark.createDataFrame([(60,), (366,)], "doy int")
    assert [r[0] for r in df.select(dates.doy_to_date("doy")).collect()] == [dt.date(2023, 3, 1), dt.date(2024, 1, 1)]


def test_day_of_year_counts_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2023, 3, 1),)], "d date")
    assert [r[0] for r in df.select(dates.day_of_year("d")).collect()] == [61, 60]


def test_lead_days_round_down(spark):
    df = spark.createDataFrame([("2024-01-02 12:00:00", dt.date(2024, 1, 2)), ("2024-01-01 12:00:00", dt.date(2024, 1, 2))],
                               "run string, fc date").withColumn("run", F.col("run").cast("timestamp_ntz"))
    assert [r[0] for r in df.select(dates.lead_days("run", "fc")).collect()] == [-1, 0]


def test_parse_dates_fails_on_bad_text(spark):
    good = spark.createDataFrame([("2024-06-10 00:00:00", "2024-06-12"), (None, None)], "run_datetime string, forecast_date string")
    rows = dates.parse_dates(good).collect()
    assert rows[0]["run_datetime"] == dt.datetime(2024, 6, 10) and rows[0]["forecast_date"] == dt.date(2024, 6, 12)
    assert rows[1]["run_datetime"] is None
    bad = spark.createDataFrame([("2024-06-10 00:00:00", "2024-13-40")], "run_datetime string, forecast_date string")
    with pytest.raises(Exception, match="unparsable"):
        dates.parse_dates(bad).collect()
    with pytest.raises(Exception, match="unparsable"):
        dates.parse_dates(bad).count()
    with pytest.raises(Exception, match="unparsable"):
        dates.parse_dates(bad).select("run_datetime").collect()


def test_round_half_even_and_levels(spark):
    df = spark.createDataFrame([(15.0,), (25.0,), (4.0,), (-6.0,), (None,)], "v double")
    got = df.select(bands.round_half_even_tens("v").alias("r")).select("r", bands.symmetric_levels("r")).collect()
    assert [r[0] for r in got] == [20, 20, 0, -10, None]
    assert got[0][1] == [-20, -10, 0, 10, 20]
    assert got[2][1] == [-10, 0, 10] and got[4][1] is None


def test_classify_bands(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (40.0,), (None,)], "v double")
    assert [r[0] for r in df.select(bands.classify("v", bands.TMAX_EDGES)).collect()] == [0, 1, 11, None]


def square(region_id, x0, y0, size, ring=0, reverse=False, close=False, admin="Testland"):
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size)]
    if reverse:
        pts = pts[::-1]
    if close:
        pts.append(pts[0])
    return [(region_id, admin, f"r{region_id}", f"R{region_id}", ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def test_point_in_polygon_holes_edges_and_overlaps(spark):
    rows = (square(1, 0, 0, 10) + square(1, 4, 4, 2, ring=1, reverse=True, close=True)
            + square(2, 8, 8, 10, reverse=True))
    regions = spark.createDataFrame(rows, REGIONS)
    stations = spark.createDataFrame(
        [("inside", 2.0, 2.0), ("hole", 5.0, 5.0), ("edge", 0.0, 5.0), ("both", 9.0, 9.0), ("vertex", 10.0, 10.0),
         ("hole_shore", 4.0, 5.0), ("outside", 20.0, 20.0), ("nocoord", None, None)],
        "station string, longitude double, latitude double")
    got = spatial.join_points_in_polygons(stations, regions).select("station", "region_id").collect()
    pairs = sorted((r[0].lstrip("0"), r[1]) for r in got)
    assert pairs == [("both", 1), ("both", 2), ("inside", 1), ("vertex", 2)]


def test_clip_keeps_shared_border_nodes_once(spark):
    regions = spark.createDataFrame(square(1, 0, 0, 1) + square(2, 1, 0, 1), REGIONS)
    nodes = grid.regular_grid(spark, grid.GridSpec(0.0, 2.0, 0.0, 1.0, 0.5))
    clipped = grid.clip_grid(nodes, regions)
    assert clipped.count() == 5 * 3
    labels = grid.grid_nodes_by_region(nodes, regions).where("latitude = 0.5 AND longitude = 1.0").collect()
    assert sorted(r["region_id"] for r in labels) == [1, 2]


def test_regular_grid_includes_both_ends(spark):
    nodes = grid.regular_grid(spark, grid.GridSpec(-104.0, -95.0, 36.0, 42.0, 0.1))
    assert nodes.count() == 91 * 61
    ends = nodes.agg(F.min("longitude"), F.max("longitude"), F.min("latitude"), F.max("latitude")).first()
    assert tuple(ends) == (-104.0, -95.0, 36.0, 42.0)


def test_nearest_node_ties_to_larger_and_clamps(spark):
    axis = spark.createDataFrame([("m", 0.0, 0.0), ("m", 1.0, 1.0), ("m", 2.0, 2.0)], "model string, latitude double, longitude double")
    pts = spark.createDataFrame([("a", 0.5, 0.5), ("b", 1.5, 1.5), ("c", -9.0, -9.0), ("d", 9.0, 9.0)],
                                "k string, latitude double, longitude double")
    got = {r["k"]: (r["node_latitude"], r["node_longitude"])
           for r in nearest.nearest_nodes(pts, axis, ["model"], ["k"]).collect()}
    assert got == {"a": (1.0, 1.0), "b": (2.0, 2.0), "c": (0.0, 0.0), "d": (2.0, 2.0)}


def test_densify_marks_gaps_and_refuses_duplicates(spark):
    schema = ("model string, run_datetime timestamp_ntz, forecast_date date, latitude double, longitude double, "
              "precipitation double, temperature_minimum double, temperature_maximum double")
    run = dt.datetime(2024, 6, 10)
    rows = [("m", run, D, 1.0, 1.0, 1.0, 2.0, 3.0), ("m", run, D, 2.0, 2.0, 1.0, 2.0, 3.0)]
    out = cube.densify_cube(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 4 and sum(r["present"] for r in out) == 2
    assert all(r["precipitation"] is None for r in out if not r["present"])
    dup = spark.createDataFrame(rows + [rows[0]], schema)
    with pytest.raises(Exception, match="duplicate grid key"):
        cube.densify_cube(dup).collect()
    with pytest.raises(Exception, match="duplicate grid key"):
        cube.densify_cube(dup).count()
    with pytest.raises(Exception, match="duplicate grid key"):
        cube.densify_cube(dup).select("latitude").collect()


def test_summary_keeps_zero_for_missing_model_precipitation(spark):
    schema = ("model string, station string, date date, state string, latitude double, longitude double, "
              "forecast_day int, temperature_maximum double, precipitation double, clim_temperature_maximum double, "
              "model_temperature_maximum double, model_precipitation double")
    rows = [("m", "s", D, "x", 1.0, 1.0, d, 20.0, 1.0, 19.0, None, None) for d in range(3)]
    out = verification.horizon_summary(spark.createDataFrame(rows, schema), 0, 5).first()
    assert out["model_precipitation"] == 0.0 and out["n_model_days"] == 0 and out["n_days"] == 3
    assert out["model_temperature_maximum"] is None


def test_require_usable_points_names_every_empty_group(spark):
    summary = spark.createDataFrame([("GFS", 1, 40.0)], "model string, horizon int, latitude double")
    with pytest.raises(ValueError, match="ECMWF horizon 1.*GFS horizon 2"):
        verification.require_usable_points(summary, [("GFS", 1), ("GFS", 2), ("ECMWF", 1)])
    counts = verification.require_usable_points(summary, [("GFS", 1)]).collect()
    assert counts[0]["n_points"] == 1


def test_climatology_station_mode_fans_out(spark):
    daily = spark.createDataFrame([("s", D, 20.0, 10.0, 10.0)],
                                  "station string, date date, temperature_maximum double, temperature_minimum double, precipitation double")
    clim = spark.createDataFrame([("s", d, 19.0, 1) for d in (156, 157, 158)], "station string, doy int, clim_temperature_maximum double, n_days long")
    fanned = obs.join_climatology(daily, clim, match="station")
    assert fanned.agg(F.sum("precipitation")).first()[0] == 30.0
    matched = obs.join_climatology(daily, clim)
    assert matched.agg(F.sum("precipitation")).first()[0] == 10.0


def test_overlapping_provinces_do_not_double_sums(spark):
    run, corners = dt.datetime(2024, 6, 10), [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    stations = spark.createDataFrame([("00000000001", 1.0, 1.0)], "station string, latitude double, longitude double")
    vertices = [(k, "X", f"p{k}", f"p{k}", 0, i, x, y) for k in (1, 2) for i, (x, y) in enumerate(corners)]
    regions = spark.createDataFrame(vertices, "region_id long, admin string, name string, name_en string, ring int, seq int, "
                                              "longitude double, latitude double")
    reports = spark.createDataFrame([(1, "2024-06", "00000000001", D, 1.0, 80.0, 60.0)],
                                    "id long, partition_key string, station string, date date, precipitation double, temperature_maximum double, "
                                    "temperature_minimum double")
    forecast = spark.createDataFrame([("m", run, D, 1.0, 1.0, 5.0, 280.0, 300.0)],
                                     "model string, run_datetime timestamp_ntz, forecast_date date, latitude double, "
                                     "longitude double, precipitation double, temperature_minimum double, "
                                     "temperature_maximum double")
    horizons = spark.createDataFrame([(5, run, -400, 400)], "horizon int, run_datetime timestamp_ntz, start_day int, end_day int")

    def summary(provinces):
        return [r.asDict() for r in verification.sweep_summary(stations, provinces, reports, forecast, horizons, "X",
                                                               dt.date(2019, 1, 1)).collect()]

    both = summary(regions)
    assert len(both) == 1 and both == summary(regions.where("region_id = 1"))
    assert both[0]["precipitation"] == pytest.approx(25.4) and both[0]["model_precipitation"] == 5.0
