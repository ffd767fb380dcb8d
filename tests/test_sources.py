"""Source readers on small inputs written by the tests (all rows made up for the tests)."""

import datetime as dt
import logging

from wxverify.sources.forecast import scan_forecast_scaled
from wxverify.sources.stations import scan_stations_csv

FORECAST = ("run_datetime timestamp_ntz, forecast_date date, latitude double, longitude double, "
            "precipitation double, temperature_minimum double, temperature_maximum double")


def test_missing_multiplier_keeps_raw_precipitation_and_warns(spark, caplog):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 10), dt.date(2024, 6, 11), 39.0, -100.0, 0.002, 280.0,
                                 float("nan"))], FORECAST)
    with caplog.at_level(logging.WARNING):
        row = scan_forecast_scaled(df, [dt.datetime(2024, 6, 10)]).first()
    assert row["precipitation"] == 0.002 and row["temperature_maximum"] is None
    assert any("precipitation_unit_multiplier" in r.getMessage() for r in caplog.records)


def test_multiplier_scales_and_null_multiplier_gives_null(spark):
    schema = FORECAST + ", precipitation_unit_multiplier double"
    run = dt.datetime(2024, 6, 10)
    df = spark.createDataFrame([(run, dt.date(2024, 6, 11), 39.0, -100.0, 0.002, 280.0, 290.0, 1000.0),
                                (run, dt.date(2024, 6, 12), 39.0, -100.0, 0.002, 280.0, 290.0, None)], schema)
    got = sorted((r["forecast_date"], r["precipitation"]) for r in scan_forecast_scaled(df, [run]).collect())
    assert abs(got[0][1] - 2.0) < 1e-12 and got[1][1] is None


def test_csv_empty_fields_and_blanks(spark, tmp_path):
    text = ("station,station_name,country,state,icao,latitude,longitude,elevation,begin_date,end_date\n"
            '123,"",,"  TX",KAAA,38.5,-99.25,-999.9,2001-03-01,2024-06-30\n'
            '00100099999,"ÁSH, LAKE ""NORTH""",US,,,,,12.5,2010-01-01,2024-06-30\n')
    path = tmp_path / "stations.csv"
    path.write_text(text, encoding="utf-8")
    rows = {r["station"]: r for r in scan_stations_csv(spark, str(path)).collect()}
    first = rows["123"]
    assert first["station_name"] == "" and first["country"] is None and first["state"] == "  TX"
    assert first["elevation"] == -999.9 and first["begin_date"] == dt.date(2001, 3, 1)
    second = rows["00100099999"]
    assert second["station_name"] == 'ÁSH, LAKE "NORTH"' and second["latitude"] is None
