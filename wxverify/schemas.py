"""Declared schemas of the input tables and the column lists the jobs keep."""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATION_COLUMNS = ["date", "id", "partition_key", "precipitation", "station",
                       "temperature_maximum", "temperature_minimum"]
REPLICA_COLUMNS = OBSERVATION_COLUMNS + ["imported_at"]
FORECAST_KEYS = ["run_datetime", "forecast_date", "latitude", "longitude"]
FORECAST_VARIABLES = ["precipitation", "temperature_minimum", "temperature_maximum"]
FORECAST_COLUMNS = FORECAST_KEYS + FORECAST_VARIABLES
PRECIP_MULTIPLIER = "precipitation_unit_multiplier"
STATION_COLUMNS = ["station", "station_name", "country", "state", "icao", "latitude", "longitude",
                   "elevation", "begin_date", "end_date"]
REGION_COLUMNS = ["region_id", "admin", "name", "name_en", "ring", "seq", "longitude", "latitude"]
DAILY_COLUMNS = ["station", "date", "temperature_maximum", "temperature_minimum", "precipitation"]

OBSERVATIONS_RAW = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("station", T.StringType()),
    T.StructField("temperature_maximum", T.DoubleType()),
    T.StructField("temperature_minimum", T.DoubleType()),
])

REPLICA = T.StructType(OBSERVATIONS_RAW.fields + [T.StructField("imported_at", T.TimestampType())])

ARRIVALS = T.StructType([T.StructField("id", T.LongType()), T.StructField("arrived_at", T.TimestampType())])

FORECAST = T.StructType([
    T.StructField("run_datetime", T.TimestampNTZType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("temperature_minimum", T.DoubleType()),
    T.StructField("temperature_maximum", T.DoubleType()),
])

FORECAST_SCALED = T.StructType(FORECAST.fields + [T.StructField(PRECIP_MULTIPLIER, T.DoubleType())])

FORECAST_STORE = T.StructType([T.StructField("model", T.StringType())] + FORECAST.fields)

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("begin_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

REGIONS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("admin", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("name_en", T.StringType()),
    T.StructField("ring", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

DAILY = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("temperature_maximum", T.DoubleType()),
    T.StructField("temperature_minimum", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
])
