"""Observation cleaning and roll-ups.

Raw reports carry sentinels (9999.9 °F for temperatures, 99.9 in for
precipitation), NULLs, repeated deliveries and station ids that lost their
leading zeros.  Everything here is a filter or a ``groupBy``.  Most stations
report once or twice a day, so reports are shuffled before they are added up:
a task then holds the days of its share of the shuffle, however large the
files are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.dates import date_lit, day_of_year, doy_to_date
from wxverify.functions.ids import pad_station
from wxverify.functions.units import fahrenheit_to_celsius, inches_to_mm
from wxverify.schemas import OBSERVATION_COLUMNS

TEMPERATURE_SENTINEL = 9999.9
PRECIP_SENTINEL = 99.9
HISTORY_START = dt.date(1900, 1, 1)


def _present(c: str, sentinel: float):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel))


def filter_valid_observations(df: DataFrame, start=HISTORY_START, temperature_sentinel: float = TEMPERATURE_SENTINEL,
                              precip_sentinel: float = PRECIP_SENTINEL) -> DataFrame:
    """Rows on or after ``start`` with present tmax and precipitation; a tmin sentinel becomes NULL.

    A NULL or sentinel in either tmax or precipitation drops the whole row.
    """
    kept = df.where((F.col("date") >= date_lit(start))
                    & _present("temperature_maximum", temperature_sentinel)
                    & _present("precipitation", precip_sentinel))
    tmin = F.when(F.col("temperature_minimum") == F.lit(temperature_sentinel), F.lit(None).cast("double")) \
        .otherwise(F.col("temperature_minimum"))
    return kept.withColumn("temperature_minimum", tmin).select(*OBSERVATION_COLUMNS)


def by_station_day(df: DataFrame) -> DataFrame:
    """Reports with padded station ids, all of one station and date in one partition."""
    return df.withColumn("station", pad_station("station")).repartition("station", "date")


def daily_observations(df: DataFrame, start=HISTORY_START, **sentinels) -> DataFrame:
    """One metric row per padded station and date: max tmax and min tmin in °C, summed precipitation in mm.

    Units are converted after aggregation; repeated rows add up in the sum.
    """
    valid = filter_valid_observations(df, start, **sentinels)
    daily = (by_station_day(valid).groupBy("station", "date")
             .agg(F.max("temperature_maximum").alias("tmax_f"),
                  F.min("temperature_minimum").alias("tmin_f"),
                  F.sum("precipitation").alias("precip_in")))
    return daily.select("station", "date",
                        fahrenheit_to_celsius("tmax_f").alias("temperature_maximum"),
                        fahrenheit_to_celsius("tmin_f").alias("temperature_minimum"),
                        inches_to_mm("precip_in").alias("precipitation"))


def same_days_of_year(df: DataFrame, period) -> DataFrame:
    """Rows of any year whose day of the year falls in the period (first and last date; None: all rows)."""
    if period is None:
        return df
    span = range(min((period[1] - period[0]).days + 1, 366))
    days = sorted({(period[0] + dt.timedelta(days=k)).timetuple().tm_yday for k in span})
    return df.where(day_of_year("date").isin(days)) if len(days) < 365 else df


def past_climatology(df: DataFrame, period=None, temperature_sentinel: float = TEMPERATURE_SENTINEL,
                     precip_sentinel: float = PRECIP_SENTINEL) -> DataFrame:
    """Per station and date, its daily maximum temperature and the climatology of all earlier years.

    ``temperature_maximum`` is the value of ``daily_observations`` (NULL on a
    day without a usable report) and ``past_temperature_maximum`` the mean of
    ``doy_climatology`` over the dates before this one with the same day of the
    year.  A forecast less than a year ahead of its run can use it: the next
    earlier such date lies before the run as well.  All reports of a station
    meet in one partition, where both are found.
    """
    tmax = _present("temperature_maximum", temperature_sentinel)
    usable = tmax & _present("precipitation", precip_sentinel) & (F.col("date") >= date_lit(HISTORY_START))
    reports = same_days_of_year(df, period).where(tmax).withColumn("station", pad_station("station")).repartition("station")
    daily = reports.groupBy("station", "date").agg(
        fahrenheit_to_celsius(F.max(F.when(usable, F.col("temperature_maximum")))).alias("temperature_maximum"),
        fahrenheit_to_celsius(F.max("temperature_maximum")).alias("highest"))
    earlier = Window.partitionBy("station", day_of_year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("station", "date", "temperature_maximum", F.avg("highest").over(earlier).alias("past_temperature_maximum"))


def raw_climatology(df: DataFrame, temperature_sentinel: float = TEMPERATURE_SENTINEL) -> DataFrame:
    """The climatology in °F with missing-value codes averaged in, beside the clean one in °C.

    Both come from one pass.  ``n_days`` counts the dates with any value and
    ``n_sentinel_days`` those whose greatest value is the code.
    """
    value = F.col("temperature_maximum")
    daily = by_station_day(df).groupBy("station", "date").agg(
        F.max(value).alias("raw"), F.max(F.when(value != temperature_sentinel, value)).alias("clean"))
    by_day = daily.groupBy("station", day_of_year("date").alias("doy")).agg(
        F.avg("raw").alias("raw_clim_temperature_maximum"), F.count("raw").alias("n_days"),
        F.count_if(F.col("raw") == temperature_sentinel).alias("n_sentinel_days"),
        F.avg(fahrenheit_to_celsius("clean")).alias("clim_temperature_maximum"))
    return by_day.withColumn("raw_celsius", fahrenheit_to_celsius("raw_clim_temperature_maximum"))


def doy_climatology(df: DataFrame, temperature_sentinel: float = TEMPERATURE_SENTINEL, period=None) -> DataFrame:
    """Per station and day of year, the mean daily maximum temperature (°C) over all history.

    Each date counts once however many reports it had; ``n_days`` is the
    number of dates behind each mean.  With a ``period`` (first and last date)
    only the days of the year that fall in it are computed.  All reports of a
    station meet in one partition, so its dates are added up without another shuffle.
    """
    df = same_days_of_year(df, period)
    usable = df.where(_present("temperature_maximum", temperature_sentinel)).withColumn("station", pad_station("station"))
    daily = (usable.repartition("station").groupBy("station", "date")
             .agg(F.max("temperature_maximum").alias("tmax_f")))
    return (daily.groupBy("station", day_of_year("date").alias("doy"))
            .agg(F.avg(fahrenheit_to_celsius("tmax_f")).alias("clim_temperature_maximum"),
                 F.count(F.lit(1)).alias("n_days")))


def join_climatology(daily: DataFrame, climatology: DataFrame, match: str = "station_doy") -> DataFrame:
    """Attach climatology to daily observations.

    ``match="station_doy"`` joins on station and day of year.  ``match="station"``
    joins on station alone, fanning every day out over all climatology days;
    sums over that result are inflated by the number of climatology days.
    """
    if match == "station_doy":
        obs = daily.withColumn("doy", day_of_year("date"))
        return obs.join(climatology.select("station", "doy", "clim_temperature_maximum"), ["station", "doy"], "inner") \
            .select("station", "date", "temperature_maximum", "temperature_minimum", "precipitation", "doy",
                    "clim_temperature_maximum")
    if match == "station":
        clim = climatology.select("station", "doy", "clim_temperature_maximum",
                                  doy_to_date("doy").alias("clim_date"))
        return daily.join(clim, "station", "inner").select(
            "station", "date", "temperature_maximum", "temperature_minimum", "precipitation",
            "doy", "clim_temperature_maximum", "clim_date")
    raise ValueError(f"unknown climatology match {match!r}")


def quarantine_reasons(temperature_sentinel: float = TEMPERATURE_SENTINEL, precip_sentinel: float = PRECIP_SENTINEL):
    """Array of rejection reasons in a fixed order; empty for a usable row."""
    reasons = F.array(
        F.when(F.col("temperature_maximum").isNull(), F.lit("tmax_null")),
        F.when(F.col("temperature_maximum") == F.lit(temperature_sentinel), F.lit("tmax_sentinel")),
        F.when(F.col("precipitation").isNull(), F.lit("precip_null")),
        F.when(F.col("precipitation") == F.lit(precip_sentinel), F.lit("precip_sentinel")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def quarantined_observations(df: DataFrame, **sentinels) -> DataFrame:
    """Rejected raw rows, unchanged, each with the list of reasons it failed."""
    tagged = df.select(*OBSERVATION_COLUMNS, quarantine_reasons(**sentinels).alias("reasons"))
    return tagged.where(F.size("reasons") > 0)


def split_observations(df: DataFrame, clean_path: str, quarantine_path: str, **sentinels) -> None:
    """Write usable rows to the clean table and rejected rows, with reasons, to the quarantine table.

    No row lands in both tables; a usable row without a date, or dated before 1900, lands in neither.
    """
    quarantined_observations(df, **sentinels).write.mode("overwrite").parquet(quarantine_path)
    filter_valid_observations(df, HISTORY_START, **sentinels).write.mode("overwrite").parquet(clean_path)


def dedupe_observations(df: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULL equal to NULL) with the number of copies."""
    return df.repartition("id", "station", "date").groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def observation_quality_report(df: DataFrame, temperature_sentinel: float = TEMPERATURE_SENTINEL,
                               precip_sentinel: float = PRECIP_SENTINEL) -> DataFrame:
    """Per padded station: raw rows, repeated deliveries, sentinels, NULLs, short ids and period.

    Distinct rows are counted by grouping on every column first, then the
    station totals are weighted by each distinct row's copy count.
    """
    distinct = dedupe_observations(df)
    n = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return (distinct.groupBy(pad_station("station").alias("station"))
            .agg(F.sum(n).cast("bigint").alias("n_rows"),
                 (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
                 weighted(F.col("temperature_maximum") == temperature_sentinel).alias("n_tmax_sentinel"),
                 weighted(F.col("temperature_minimum") == temperature_sentinel).alias("n_tmin_sentinel"),
                 weighted(F.col("precipitation") == precip_sentinel).alias("n_precip_sentinel"),
                 weighted(F.col("temperature_maximum").isNull()).alias("n_tmax_null"),
                 weighted(F.col("temperature_minimum").isNull()).alias("n_tmin_null"),
                 weighted(F.col("precipitation").isNull()).alias("n_precip_null"),
                 weighted(F.length("station") < 11).alias("n_unpadded"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def normalize_station_ids(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Every distinct raw station spelling with its padded form and its observation row count."""
    obs = observations.where(F.col("station").isNotNull()).groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    listed = stations.where(F.col("station").isNotNull()).select("station", F.lit(0).cast("bigint").alias("rows"))
    both = obs.unionByName(listed).groupBy(F.col("station").alias("raw_station")).agg(F.sum("rows").alias("rows"))
    return both.select("raw_station", pad_station("raw_station").alias("station"), F.col("rows").cast("bigint"))


def approx_station_days(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per month, exact raw row count and an approximate count of distinct padded stations."""
    return (df.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(pad_station("station"), rsd).alias("approx_stations")))


def station_coverage(stations: DataFrame, observations: DataFrame, period_start, period_end) -> DataFrame:
    """Per listed station row: reported days, usable days, first and last report, listed days in the period."""
    usable = ((F.col("date") >= date_lit(HISTORY_START)) & _present("temperature_maximum", TEMPERATURE_SENTINEL)
              & _present("precipitation", PRECIP_SENTINEL))
    days = by_station_day(observations).groupBy("station", "date").agg(F.max(usable).alias("valid"))
    per_station = days.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_report_days"),
        F.count_if("valid").alias("n_valid_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    listed = stations.select(pad_station("station").alias("station"), "begin_date", "end_date")
    lo = F.greatest(F.col("begin_date"), date_lit(period_start))
    hi = F.least(F.col("end_date"), date_lit(period_end))
    listed_days = F.greatest(F.datediff(hi, lo) + 1, F.lit(0))
    out = listed.join(per_station, "station", "left")
    return out.select("station",
                      F.coalesce("n_report_days", F.lit(0)).cast("bigint").alias("n_report_days"),
                      F.coalesce("n_valid_days", F.lit(0)).cast("bigint").alias("n_valid_days"),
                      "first_date", "last_date",
                      F.coalesce(listed_days, F.lit(0)).cast("bigint").alias("listed_days"))
