"""Calendar helpers: day of year, display dates, lead days, parsing, analysis dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLIMATOLOGY_DISPLAY_YEAR = 2023
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A naive timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast(T.TimestampNTZType())


def utc_instant(value) -> Column:
    """A UTC instant literal (TimestampType)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast(T.TimestampType())


def date_lit(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast(T.DateType())


def day_of_year(c) -> Column:
    """1-366; from March on, leap-year dates are one higher than other years."""
    return F.dayofyear(_col(c)).cast("int")


def doy_to_date(c, year: int = CLIMATOLOGY_DISPLAY_YEAR) -> Column:
    """Day of year placed in a fixed display year; 366 rolls over to the next 1 January."""
    return F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), _col(c).cast("int") - 1)


def lead_days(run, forecast_date) -> Column:
    """Whole days from a naive run time to a forecast date at 00:00, rounded down."""
    fc = _col(forecast_date).cast(T.TimestampNTZType())
    seconds = F.timestamp_diff("SECOND", _col(run).cast(T.TimestampNTZType()), fc)
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")


def parse_timestamp_ntz(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to a naive timestamp; any non-NULL text that does not parse fails the job."""
    s = _col(c)
    parsed = F.try_to_timestamp(s, F.lit(fmt)).cast(T.TimestampNTZType())
    return F.when(s.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparsable timestamp: "), s))).otherwise(parsed)


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text to a date; any non-NULL text that does not parse fails the job."""
    s = _col(c)
    parsed = F.to_date(F.try_to_timestamp(s, F.lit(fmt)))
    return F.when(s.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparsable date: "), s))).otherwise(parsed.cast("date"))


def parse_dates(df: DataFrame, timestamp_cols=("run_datetime",), date_cols=("forecast_date",)) -> DataFrame:
    """Convert text run times and forecast dates to typed columns.

    Text that does not parse fails the job whichever columns are read, because the check filters the rows.
    """
    parsed = {**{c: parse_timestamp_ntz(c) for c in timestamp_cols}, **{c: parse_date(c) for c in date_cols}}
    out = df
    for c, value in parsed.items():
        out = out.where(value.isNotNull() | F.col(c).isNull())
    return out.withColumns(parsed)


def analysis_dates(spark: SparkSession, as_of, horizons) -> DataFrame:
    """One row per horizon: run = as_of - h days at 00:00, lead window 0..h.

    ``as_of`` is explicit (never the wall clock) so a rerun repeats.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    rows = [(int(h), dt.datetime.combine(as_of - dt.timedelta(days=int(h)), dt.time()).strftime("%Y-%m-%d %H:%M:%S"),
             0, int(h)) for h in horizons]
    df = spark.createDataFrame(rows, "horizon int, run_text string, start_day int, end_day int")
    return (df.withColumn("run_datetime", F.col("run_text").cast(T.TimestampNTZType()))
              .withColumn("run_date", F.to_date("run_datetime"))
              .drop("run_text"))
