"""Reports and side outputs against values worked out by hand (made-up rows)."""

import datetime as dt

import pytest

from wxverify import jobs
from wxverify.operators.cube import forecast_run_completeness
from wxverify.operators.observations import doy_climatology, station_coverage
from wxverify.plans import sync, verification
from wxverify.schemas import OBSERVATIONS_RAW

D = dt.date


def observed(spark, rows):
    return spark.createDataFrame([(d, i, "", rain, station, tmax, 40.0) for i, (station, d, tmax, rain) in enumerate(rows)],
                                 OBSERVATIONS_RAW)


def test_climatology_averages_daily_maxima(spark):
    raw = observed(spark, [("7", D(2022, 6, 10), 50.0, 0.0), ("7", D(2022, 6, 10), 41.0, 0.0), ("7", D(2023, 6, 10), 68.0, 0.0),
                           ("7", D(2023, 6, 11), 9999.9, 0.0), ("7", D(2023, 7, 1), 32.0, 0.0)])
    rows = {r["doy"]: r for r in doy_climatology(raw).collect()}
    assert set(rows) == {161, 182} and rows[161]["n_days"] == 2
    assert rows[161]["clim_temperature_maximum"] == pytest.approx(15.0)
    window = doy_climatology(raw, period=(D(2024, 6, 8), D(2024, 6, 12))).collect()
    assert [(r["doy"], r["n_days"]) for r in window] == [(161, 2)]


def test_coverage_counts_reported_and_usable_days(spark):
    stations = spark.createDataFrame([("1", D(2023, 12, 30), D(2024, 1, 4)), ("2", D(2010, 1, 1), D(2012, 1, 1))],
                                     "station string, begin_date date, end_date date")
    raw = observed(spark, [("1", D(2024, 1, 1), 50.0, 0.1), ("00000000001", D(2024, 1, 1), 9999.9, 0.1),
                           ("1", D(2024, 1, 3), 50.0, 99.9)])
    rows = sorted(map(tuple, station_coverage(stations, raw, D(2024, 1, 1), D(2024, 6, 30)).collect()))
    assert rows == [("00000000001", 2, 1, D(2024, 1, 1), D(2024, 1, 3), 4), ("00000000002", 0, 0, None, None, 0)]


def test_completeness_finds_the_missing_cell(spark):
    run = dt.datetime(2024, 6, 1)
    rows = [("m", run, D(2024, 6, 1), 40.0, 1.0, 0.0, 280.0, 290.0), ("m", run, D(2024, 6, 1), 40.5, 1.0, None, 280.0, 290.0),
            ("m", run, D(2024, 6, 2), 40.0, 1.0, 0.0, 280.0, float("nan"))]
    fc = spark.createDataFrame(rows, "model string, run_datetime timestamp_ntz, forecast_date date, latitude double, "
                                     "longitude double, precipitation double, temperature_minimum double, temperature_maximum double")
    row = forecast_run_completeness(fc, full_days=2).first()
    assert (row["n_rows"], row["n_dates"], row["n_latitudes"], row["n_longitudes"]) == (3, 2, 2, 1)
    assert (row["missing_cells"], row["n_missing_values"], row["max_lead"], row["complete"]) == (1, 2, 1, False)


def test_grid_job_delivers_its_station_points(spark, sf001, tmp_path):
    grid = jobs.verification_grid(spark, sf001, out=str(tmp_path))
    assert grid.columns == ["iy", "ix", "latitude", "longitude", *verification.GRID_LAYERS]
    points = spark.read.parquet(f"{tmp_path}/points")
    summary = jobs.horizon_summary(spark, sf001).where("model = 'GFS'")
    want = summary.where("temperature_maximum IS NOT NULL AND model_temperature_maximum IS NOT NULL")
    key = ["station", "latitude", "longitude"]
    assert sorted(map(tuple, points.where("variable = 'tmax'").select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_observation_and_detail_jobs_deliver_their_side_tables(spark, sf001, tmp_path):
    jobs.station_observations(spark, sf001, out=f"{tmp_path}/a")
    inside = jobs.join_points_in_polygons(spark, sf001).where(f"admin = '{jobs.DEFAULT.country}'")
    assert spark.read.parquet(f"{tmp_path}/a/stations").count() == inside.count() > 0
    jobs.table_details(spark, sf001, out=f"{tmp_path}/b")
    dates = sorted(r[0] for r in jobs.Tables(spark, sf001).replica().select("date").collect())
    for name, want in (("first_rows", dates[:5]), ("last_rows", dates[-10:])):
        assert sorted(r["date"] for r in spark.read.parquet(f"{tmp_path}/b/{name}").collect()) == want


def test_missing_rows_are_those_up_to_the_mark(spark):
    raw = observed(spark, [("1", D(2024, 6, 1), 50.0, 0.0), ("1", D(2024, 6, 2), 50.0, 0.0), ("1", D(2024, 6, 3), 50.0, 0.0)])
    replica = sync.stamp_imported_at(raw.where("id = 1"), dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc))
    assert [tuple(r) for r in sync.replica_missing_rows(raw.unionAll(raw), replica).collect()] == [(0, D(2024, 6, 1), "1", 2)]
