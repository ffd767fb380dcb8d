"""Reports over the forecast archive, latency and neighbour checks against worked-out values (made-up rows)."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import shuffled_rows
from wxverify import jobs
from wxverify.operators.neighbours import fill_missing_temperatures, neighbour_sites, neighbour_temperature_check, station_breakpoints
from wxverify.operators.nearest import join_nearest_grid
from wxverify.operators.observations import (dedupe_observations, doy_climatology, observation_quality_report, past_climatology,
                                             raw_climatology)
from wxverify.plans import archive
from wxverify.plans.neighbourhood import precipitation_neighbourhood_skill
from wxverify.plans.sync import observation_latency
from wxverify.plans.verification import sample_at_sites
from wxverify.schemas import ARRIVALS, OBSERVATIONS_RAW, REPLICA

D = dt.date
SAMPLES = ("model string, site string, station string, run_datetime timestamp_ntz, forecast_date date, forecast_day int, "
           "model_temperature_maximum double, model_precipitation double")


def fahrenheit(celsius):
    return celsius * 9 / 5 + 32


def observed(spark, values):
    """``values``: (station, date) to °C."""
    return spark.createDataFrame([(d, i, "", 0.1, s, fahrenheit(t), None) for i, ((s, d), t) in enumerate(values.items())], OBSERVATIONS_RAW)


def daily_runs(spark, first, runs, leads, value):
    rows = []
    for r in range(runs):
        run = first + dt.timedelta(days=r)
        rows += [("GFS", "1", "00000000001", dt.datetime.combine(run, dt.time()), run + dt.timedelta(days=k), k, value(r, k), 1.0)
                 for k in range(leads)]
    return spark.createDataFrame(rows, SAMPLES)


def test_rivals_know_only_what_was_known_at_the_run(spark):
    station = "00000000001"
    days = {(station, D(2024, 5, 31) + dt.timedelta(days=k)): 20.0 + k for k in range(6)}
    days |= {(station, D(2023, 6, k)): 10.0 for k in range(1, 6)} | {(station, D(2022, 6, 3)): 16.0}
    samples = daily_runs(spark, D(2024, 6, 1), 4, 2, lambda r, k: 21.0 + r + k + 2.0 * (r + 1))
    result = {r["forecast_day"]: r for r in archive.forecast_against_baselines(samples, past_climatology(observed(spark, days))).collect()}
    # Lead 0: the errors of the four runs are 2, 4, 6 and 8; the runs after the first know the mean of those before.
    zero = result[0]
    assert zero["n_pairs"] == 3
    assert zero["model_rmse"] == pytest.approx(math.sqrt((16 + 36 + 64) / 3))
    assert zero["corrected_rmse"] == pytest.approx(math.sqrt((2 ** 2 + 3 ** 2 + 4 ** 2) / 3))
    assert zero["persistence_rmse"] == pytest.approx(1.0)
    assert zero["climatology_rmse"] == pytest.approx(math.sqrt((9 ** 2 + 13 ** 2 + 14 ** 2) / 3))  # in a leap year June 2 is day 154
    # Lead 1: on June 3 the forecast for June 2 is known, on June 2 none is.
    assert result[1]["n_pairs"] == 1


def test_later_observations_change_no_earlier_forecast(spark):
    station, run = "00000000001", D(2024, 6, 4)
    samples = daily_runs(spark, D(2024, 6, 1), 4, 3, lambda r, k: 25.0 + r + k)
    newest = samples.where(F.to_date("run_datetime") == F.lit(run))

    def forecast(extra):
        from wxverify.operators.observations import daily_observations
        seen = {(station, D(2024, 6, 1) + dt.timedelta(days=k)): 20.0 for k in range(3)} | extra
        errors = archive.past_errors(samples.where(F.to_date("run_datetime") < F.lit(run)), daily_observations(observed(spark, seen)), run)
        return sorted(map(tuple, archive.corrected_forecast(newest, errors).collect()))

    early = forecast({})
    assert early == forecast({(station, run): 60.0, (station, D(2024, 6, 5)): -60.0})
    assert [r[3] for r in early] == pytest.approx([28 - 6, 29 - 6.5, 30 - 7]) and all(r[4] is None and r[5] == r[3] for r in early)


def test_revisions_skip_a_missing_run(spark):
    rows = [("GFS", dt.datetime(2024, 6, d), D(2024, 6, 9), 1.0, 2.0, p, None, t)
            for d, p, t in [(1, 1.0, 280.0), (2, 3.0, 281.5), (4, 9.0, 290.0), (5, None, 289.0)]]
    schema = ("model string, run_datetime timestamp_ntz, forecast_date date, latitude double, longitude double, precipitation double, "
              "temperature_minimum double, temperature_maximum double")
    got = {r["forecast_day"]: tuple(r)[2:] for r in archive.forecast_revisions(spark.createDataFrame(rows, schema)).collect()}
    assert got == {7: (1, 1.5, 1.5, 1, 2.0, 2.0), 4: (1, -1.0, 1.0, 0, None, None)}


def test_events_add_up_at_every_threshold(spark):
    rows = [("GFS", 1, told, seen) for told, seen in [(5.0, 4.9), (5.0, 5.0), (0.0, 260.0), (12.0, 10.0), (0.0, 0.0), (None, 9.0)]]
    pairs = spark.createDataFrame(rows, "model string, forecast_day int, model_precipitation double, precipitation double")
    got = {r["threshold"]: tuple(r)[3:] for r in archive.precipitation_event_skill(pairs).collect()}
    assert len(got) == 12 and all(sum(r[:4]) == 5 for r in got.values())
    assert got[5] == (2, 1, 1, 1, pytest.approx(2 / 3), pytest.approx(1 / 3), 0.5, 1.0)
    assert got[250] == (0, 1, 0, 4, 0.0, None, 0.0, 0.0)


def test_history_agrees_with_the_sweep(spark, sf001):
    sweep = jobs.verification_sweep_summary(spark, sf001)
    error = F.col("model_temperature_maximum") - F.col("temperature_maximum")
    want = sweep.groupBy("model", "horizon").agg(F.count("*"), F.count(error), F.avg(error), F.avg(F.abs(error)))
    got = jobs.verification_history(spark, sf001).where("analysis_date = '2024-06-25'").select(
        "model", "horizon", "n_stations", "n_tmax_stations", "tmax_bias", "tmax_mae")
    want, got = sorted(map(tuple, want.collect())), sorted(map(tuple, got.collect()))
    assert len(got) == 12 and all(g == pytest.approx(w) if not isinstance(g[0], str) else g[:4] == w[:4] and g[4:] == pytest.approx(w[4:])
                                  for g, w in zip(got, want))


def test_neighbours_equal_brute_force_at_poles_and_date_line(spark):
    r = random.Random(4)
    places = [(r.uniform(*lat), r.uniform(*lon)) for lat, lon in [((89.3, 90), (-180, 180)), ((-1, 1), (179.3, 180)), ((-1, 1), (-180, -179.3)),
                                                                  ((-90, -89.4), (-180, 180)), ((45, 46), (7, 8))] for _ in range(40)]
    places += [places[0], (90.0, 0.0), (90.0, 77.0)]
    rows = [(str(i), lat, lon) for i, (lat, lon) in enumerate(places)] + [("0" * 10 + "3", *places[3]), ("9999", None, None)]
    stations = spark.createDataFrame(rows, "station string, latitude double, longitude double")

    def km(a, b):
        (p, x), (q, y) = (map(math.radians, v) for v in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    want = {(a[0], b[0]) for a in rows[:-1] for b in rows[:-1] if a[0].zfill(11) != b[0].zfill(11) and km(a[1:], b[1:]) <= 50}
    found = [(r["site"], r["neighbour"]) for r in neighbour_sites(stations).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 500


def test_departure_counts_days_with_a_reporting_neighbour(spark):
    stations = spark.createDataFrame([("1", 40.0, 5.0), ("2", 40.1, 5.0), ("3", 40.0, 5.1), ("4", 60.0, 5.0)],
                                     "station string, latitude double, longitude double")
    daily = spark.createDataFrame([(s.zfill(11), D(2024, 1, d), t) for s, d, t in [
        ("1", 1, 10.0), ("2", 1, 14.0), ("3", 1, 12.0), ("1", 2, 9.0), ("2", 2, 5.0), ("1", 3, 1.0), ("4", 1, 3.0)]],
        "station string, date date, temperature_maximum double")
    got = {r[0]: tuple(r)[1:] for r in neighbour_temperature_check(stations, daily).collect()}
    assert got == {"1": (2, 2, 0.5, 3.5), "2": (2, 2, pytest.approx(-0.5), 3.5), "3": (2, 1, 0.0, 0.0)}


def test_raw_climatology_averages_the_code(spark):
    rows = [(D(2023, 3, 1), 1, "", None, "1", 50.0, None), (D(2022, 3, 1), 2, "", None, "1", 9999.9, None),
            (D(2022, 3, 1), 3, "", None, "1", 70.0, None), (D(2021, 3, 1), 4, "", None, "1", None, None)]
    row = raw_climatology(spark.createDataFrame(rows, OBSERVATIONS_RAW)).first()
    assert (row["doy"], row["n_days"], row["n_sentinel_days"]) == (60, 2, 1)
    assert row["raw_clim_temperature_maximum"] == pytest.approx((50 + 9999.9) / 2)
    assert row["clim_temperature_maximum"] == pytest.approx((10 + (70 - 32) * 5 / 9) / 2)


def test_latency_by_the_load_that_covers_a_date(spark):
    def at(day, hour):
        return dt.datetime(2024, 6, day, hour, tzinfo=dt.timezone.utc)

    def rows(pairs, extra=()):
        return [(D(2024, 6, day), i, "", 0.0, "1", 50.0, 40.0, *extra) for i, day in pairs]

    source = spark.createDataFrame(rows([(1, 1), (2, 1), (2, 1), (3, 2), (4, 4), (5, 9)]), OBSERVATIONS_RAW)
    replica = spark.createDataFrame(rows([(1, 1)], (at(3, 0),)) + rows([(3, 2)], (at(3, 1),)) + rows([(1, 1)], (at(4, 0),))
                                    + rows([(4, 4)], (at(5, 0),)), REPLICA)
    arrivals = spark.createDataFrame([(1, at(1, 20)), (2, at(3, 6)), (2, at(3, 3)), (4, at(6, 12)), (99, at(9, 9))], ARRIVALS)
    got = {r["load_date"].day: tuple(r)[2:] for r in observation_latency(source, replica, arrivals).collect()}
    assert got == {3: (3, 1, 1, 3.0, 3.0), 4: (0, 0, 0, None, None), 5: (1, 1, 0, 36.0, 36.0)}


def test_break_is_found_where_a_station_moved(spark):
    stations = spark.createDataFrame([("1", 40.0, 5.0), ("2", 40.1, 5.0), ("3", 60.0, 5.0)], "station string, latitude double, longitude double")
    months = [D(2023, m, 1) for m in range(1, 11)]
    shifted = [(m, 10.0 + (2.0 if k >= 6 else 0.0) + 0.1 * (k % 2)) for k, m in enumerate(months)]
    daily = spark.createDataFrame([("1".zfill(11), m, t) for m, t in shifted] + [(s.zfill(11), m, 10.0) for s in "23" for m in months],
                                  "station string, date date, temperature_maximum double")
    got = {r["station"]: r for r in station_breakpoints(stations, daily).collect()}
    assert set(got) == {"1", "2"}
    assert got["1"]["break_month"] == got["2"]["break_month"] == D(2023, 7, 1) and got["1"]["n_months"] == 10
    assert got["1"]["shift"] == pytest.approx(2.0) == -got["2"]["shift"]
    x = np.array([t for _, t in shifted]) - 10
    z = (x - x.mean()) / x.std()
    assert got["1"]["statistic"] == pytest.approx(max(k * z[:k].mean() ** 2 + (10 - k) * z[k:].mean() ** 2 for k in range(1, 10)))


def test_gaps_are_filled_from_neighbours_less_their_usual_distance(spark):
    stations = spark.createDataFrame([("1", 40.0, 5.0), ("2", 40.1, 5.0), ("3", 40.0, 5.1), ("4", 40.0, 5.2)],
                                     "station string, latitude double, longitude double")
    values = {("1", 1): 10.0, ("1", 2): 12.0, ("1", 6): 11.0, ("2", 1): 13.0, ("2", 2): 17.0, ("2", 3): 20.0, ("2", 4): 21.0,
              ("3", 2): 11.0, ("3", 3): 9.0, ("4", 3): 99.0, ("4", 4): 99.0}
    daily = spark.createDataFrame([(s.zfill(11), D(2024, 1, d), t) for (s, d), t in values.items()], "station string, date date, temperature_maximum double")
    got = [tuple(r)[1:] for r in fill_missing_temperatures(stations, daily).where("station = '1'").orderBy("date").collect()]
    # Station 2 reads 4 degrees warmer and station 3 one colder; station 4 never reported with station 1.
    assert got == [(D(2024, 1, 1), 10.0, False, 0), (D(2024, 1, 2), 12.0, False, 0), (D(2024, 1, 3), 13.0, True, 2),
                   (D(2024, 1, 4), 17.0, True, 1), (D(2024, 1, 5), None, True, 0), (D(2024, 1, 6), 11.0, False, 0)]


def test_heat_waves_need_unbroken_days_and_whole_runs(spark):
    station = "1".zfill(11)
    hot = {10: 35.0, 11: 36.0, 12: 38.0, 13: 35.5, 15: 40.0, 16: 40.0, 18: 37.0, 19: 37.0, 20: 37.0}
    daily = spark.createDataFrame([(station, D(2024, 6, d), hot.get(d, 30.0)) for d in range(8, 22) if d != 17],
                                  "station string, date date, temperature_maximum double")
    told = {(7, 10): 35.0, (7, 11): 36.0, (7, 12): 37.0, (9, 10): 34.9, (9, 11): 40.0, (9, 12): 40.0, (10, 10): 36.0, (10, 11): 36.0,
            (10, 12): 36.0, (11, 11): 40.0, (11, 12): 40.0, (11, 13): 40.0, (8, 10): 40.0, (8, 11): None, (8, 12): 40.0,
            (18, 18): 30.0, (18, 19): 30.0, (18, 20): 30.0}
    samples = spark.createDataFrame([("GFS", "1", station, dt.datetime(2024, 6, r), D(2024, 6, d), d - r, t, None) for (r, d), t in told.items()], SAMPLES)
    got = sorted(map(tuple, archive.heat_wave_warnings(samples, daily).collect()), key=lambda r: r[1])
    assert got == [("1", D(2024, 6, 10), D(2024, 6, 13), "GFS", 38.0, 3, 2, 3), ("1", D(2024, 6, 18), D(2024, 6, 20), "GFS", 37.0, 1, 0, None)]


def test_interval_of_a_difference(spark):
    draw = random.Random(8)
    rows = []
    for day in range(40):
        shared = draw.gauss(0.5, 1)
        for site in range(1 + day % 3):
            key = (str(site), dt.datetime(2024, 1, 1) + dt.timedelta(days=day), D(2024, 1, 1) + dt.timedelta(days=day), 0, 10.0)
            rows += [("GFS", *key, 15.0 + shared), ("ECMWF", *key, 5.0)]
    rows += [(m, "1", dt.datetime(2024, 1, 1), D(2024, 1, 2), 1, 10.0, t) for m, t in (("GFS", 11.0), ("ECMWF", 13.0))]
    pairs = spark.createDataFrame(rows, "model string, site string, run_datetime timestamp_ntz, forecast_date date, forecast_day int, "
                                        "temperature_maximum double, model_temperature_maximum double")
    (zero, one), (back, _) = (sorted(map(tuple, archive.model_difference_significance(pairs, m).collect()))
                              for m in (("GFS", "ECMWF"), ("ECMWF", "GFS")))
    assert one == (1, 1, 1, -2.0, -2.0, -2.0)
    assert back[3:] == pytest.approx((-zero[3], -zero[5], -zero[4])) and zero[1:3] == (79, 40)
    by_day = {}
    for r in rows[:-2:2]:
        by_day.setdefault(r[3], []).append(r[6] - 15.0)
    means = sorted(sum(map(sum, drawn)) / sum(map(len, drawn)) for drawn in (draw.choices(list(by_day.values()), k=40) for _ in range(20_000)))
    assert zero[4] == pytest.approx(means[500], abs=0.05 * (zero[5] - zero[4])) and zero[5] == pytest.approx(means[-500], abs=0.05 * (zero[5] - zero[4]))


def test_neighbourhoods_equal_plain_counts(spark):
    draw = random.Random(9)
    nodes = [(y, x, draw.choice([0.0, 4.0, 12.0]), draw.choice([0.0, 6.0, 12.0])) for y in range(3, 12) for x in range(7, 20) if draw.random() < 0.8]
    grid = spark.createDataFrame([("GFS", 1, *n) for n in nodes] + [("GFS", 1, 4, 90, None, 50.0)],
                                 "model string, horizon int, iy int, ix int, precipitation double, model_precipitation double")
    got = {(r["threshold"], r["width"]): tuple(r)[4:] for r in precipitation_neighbourhood_skill(grid, (5, 10, 20), (1, 3, 5)).collect()}
    for threshold, width in got:
        told, seen = [], []
        for y, x, *_ in nodes:
            near = [n for n in nodes if abs(n[0] - y) <= width // 2 and abs(n[1] - x) <= width // 2]
            seen.append(sum(n[2] >= threshold for n in near) / len(near))
            told.append(sum(n[3] >= threshold for n in near) / len(near))
        most = sum(a * a + b * b for a, b in zip(told, seen))
        want = (sum(told) / len(told), sum(seen) / len(seen), 2 * sum(a * b for a, b in zip(told, seen)) / most if most else None)
        assert got[threshold, width] == (pytest.approx(want) if most else want)
    assert len(got) == 9 and got[20, 5] == (0.0, 0.0, None)


@pytest.mark.parametrize("compare", [fill_missing_temperatures, neighbour_temperature_check, station_breakpoints])
def test_series_are_not_copied_to_every_neighbour(spark, compare):
    stations = spark.createDataFrame([(str(k), 40.0 + k / 1000, -100.0) for k in range(30)], "station string, latitude double, longitude double")
    days = spark.range(30 * 200).selectExpr("lpad(string(id % 30), 11, '0') station", "date_add(date'2024-01-01', int(id / 30)) date",
                                            "double(id % 7) temperature_maximum").where("(day(date) + int(station)) % 5 > 0")
    assert shuffled_rows(compare(stations, days)) < 2 * days.count()


def test_stations_without_reports_or_neighbours(spark):
    stations = spark.createDataFrame([("1", 40.0, -100.0), ("2", 40.1, -100.0), ("3", 10.0, 0.0), ("4", None, None)],
                                     "station string, latitude double, longitude double")
    days = spark.createDataFrame([("00000000001", D(2024, 1, 1), 5.0), ("00000000001", D(2024, 1, 3), 6.0), ("00000000003", D(2024, 1, 1), 7.0)],
                                 "station string, date date, temperature_maximum double")
    assert sorted(tuple(r) for r in fill_missing_temperatures(stations, days).collect()) == [
        ("1", D(2024, 1, 1), 5.0, False, 0), ("1", D(2024, 1, 2), None, True, 0), ("1", D(2024, 1, 3), 6.0, False, 0),
        ("3", D(2024, 1, 1), 7.0, False, 0)]
    assert neighbour_temperature_check(stations, days).count() == 0


def planned(df) -> str:
    """The physical plan as text, from the result down to the tables."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [doy_climatology, dedupe_observations, observation_quality_report, raw_climatology, past_climatology])
def test_reports_are_shuffled_before_they_are_grouped(spark, report):
    plan = planned(report(spark.createDataFrame([], OBSERVATIONS_RAW)))
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_latency_shuffles_ids_before_they_are_grouped(spark):
    empty = [spark.createDataFrame([], s) for s in (OBSERVATIONS_RAW, REPLICA, ARRIVALS)]
    assert planned(observation_latency(*empty)).count("REPARTITION_BY_COL") == 2


def test_stations_and_their_nodes_are_not_grouped(spark):
    stations = spark.createDataFrame([("1", 40.0, -100.0)], "station string, latitude double, longitude double")
    grid = spark.createDataFrame([("GFS", 1, 40.0, -100.0)], "model string, run_datetime int, latitude double, longitude double")
    plan = planned(join_nearest_grid(stations, grid))
    assert plan.index("Join") < plan.index("Aggregate")


@pytest.mark.parametrize("compare", [fill_missing_temperatures, station_breakpoints, neighbour_temperature_check])
def test_lists_of_neighbours_are_not_collected(spark, compare):
    stations = spark.createDataFrame([("1", 40.0, -100.0)], "station string, latitude double, longitude double")
    days = spark.createDataFrame([("00000000001", D(2024, 1, 1), 5.0)], "station string, date date, temperature_maximum double")
    assert "collect_list(neighbour_station" not in planned(compare(stations, days))


def test_climatology_shuffles_reports_once(spark):
    plan = planned(doy_climatology(spark.createDataFrame([], OBSERVATIONS_RAW)))
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_COL") == 1


def test_forecasts_are_shuffled_once_for_all_baselines(spark):
    samples = daily_runs(spark, D(2024, 6, 1), 100, 10, lambda r, k: 20.0 + r % 7 + k)
    days = spark.range(110).selectExpr("'00000000001' station", "date_add(date'2024-06-01', int(id)) date",
                                       "double(id % 9) temperature_maximum", "double(id % 5) past_temperature_maximum")
    assert shuffled_rows(archive.forecast_against_baselines(samples, days)) < 1.3 * samples.count()


def test_stations_meet_whole_series_of_their_nodes(spark):
    stations = spark.range(200).selectExpr("string(id) station", "40.0 latitude", "-100.0 longitude")
    forecast = spark.range(15).selectExpr("'GFS' model", "timestamp_ntz'2024-06-01 00:00:00' run_datetime", "date_add(date'2024-06-01', int(id)) forecast_date",
                                          "40.0 latitude", "-100.0 longitude", "1.0 precipitation", "280.0 temperature_minimum", "290.0 temperature_maximum")
    samples = sample_at_sites(stations, forecast)
    assert samples.count() == 200 * 15
    assert shuffled_rows(samples) < 200 * 15 / 2
