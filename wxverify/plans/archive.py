"""Reports over the whole forecast archive: every run, lead day and analysis date.

Each reads the archive once.  What a forecast is compared with or corrected by
is known before its run, so later observations never change an earlier result.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.bands import PRECIP_EDGES, classify
from wxverify.functions.dates import date_lit, lead_days
from wxverify.plans.skill import forecast_pairs

SECONDS_PER_DAY = 86400


def forecast_revisions(forecast: DataFrame) -> DataFrame:
    """Per model and lead day of the newer run: how far values moved from the run exactly 24 hours earlier.

    Rows of one node and date meet in one shuffle; the earlier run is looked up by its time, so a missing run is never
    bridged.
    """
    seconds = F.unix_timestamp(F.col("run_datetime").cast("string"))
    day_before = (Window.partitionBy("model", "latitude", "longitude", "forecast_date").orderBy("at")
                  .rangeBetween(-SECONDS_PER_DAY, -SECONDS_PER_DAY))
    older = F.max(F.struct("temperature_maximum", "precipitation")).over(day_before)
    both = forecast.withColumn("at", seconds).withColumn("older", older).where("older is not null")
    tmax, precip = (F.col(c) - F.col(f"older.{c}") for c in ("temperature_maximum", "precipitation"))
    return both.groupBy("model", lead_days("run_datetime", "forecast_date").alias("forecast_day")).agg(
        F.count(tmax).alias("n_tmax"), F.avg(tmax).alias("tmax_mean_change"), F.avg(F.abs(tmax)).alias("tmax_mean_abs_change"),
        F.count(precip).alias("n_precip"), F.avg(precip).alias("precip_mean_change"),
        F.avg(F.abs(precip)).alias("precip_mean_abs_change"))


def precipitation_event_skill(pairs: DataFrame, thresholds=tuple(int(e) for e in PRECIP_EDGES if e > 0)) -> DataFrame:
    """Per model, lead day and threshold: hits, misses and false alarms of daily totals at or above it, with their scores.

    Pairs are counted once, by observed and forecast band; the counts of all thresholds are sums over that small table.
    """
    bands = {"seen": classify("precipitation", list(thresholds)), "told": classify("model_precipitation", list(thresholds))}
    counts = (pairs.where("precipitation is not null and model_precipitation is not null")
              .groupBy("model", "forecast_day", *[b.alias(n) for n, b in bands.items()]).agg(F.count("*").alias("n")))
    levels = F.posexplode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("level", "threshold")
    seen, told = F.col("seen") > F.col("level"), F.col("told") > F.col("level")

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

    sums = counts.select("*", levels).groupBy("model", "forecast_day", "threshold").agg(
        total(seen & told).alias("hits"), total(seen & ~told).alias("misses"), total(~seen & told).alias("false_alarms"),
        total(~seen & ~told).alias("correct_negatives"))

    def share(part: str, of: str):
        return F.expr(f"try_divide(double({part}), double({of}))")

    return sums.select("*", share("hits", "hits + misses").alias("hit_rate"),
                       share("false_alarms", "hits + false_alarms").alias("false_alarm_ratio"),
                       share("hits", "hits + misses + false_alarms").alias("threat_score"),
                       share("hits + false_alarms", "hits + misses").alias("frequency_bias"))


def forecast_against_baselines(samples: DataFrame, station_days: DataFrame) -> DataFrame:
    """Per model and lead day: error of the forecast, of itself freed of its past error, of climatology and of persistence.

    ``samples`` come from ``sample_at_sites`` and ``station_days`` from ``past_climatology``.  A model's past error at a
    site and lead day is its mean over forecasts whose date had passed before the run.  Each forecast stands twice in
    one ordered window, as a question on the day of its run and as a known error on the day that it was made for.

    Forecasts and days are shuffled once, by station.  Whatever a forecast is compared with is then in its partition,
    where windows by date find it.
    """
    model, seen = F.col("model_temperature_maximum"), F.col("temperature_maximum")
    made = samples.where(model.isNotNull() & F.col("station").isNotNull() & F.col("forecast_date").isNotNull()).select(
        "station", "forecast_date", F.to_date("run_datetime").alias("run_date"), "model", "site", "forecast_day", model)
    days = station_days.select("station", F.col("date").alias("forecast_date"), F.date_add("date", 1).alias("run_date"),
                               seen, "past_temperature_maximum", F.lit(True).alias("is_day"))
    both = made.unionByName(days, allowMissingColumns=True).repartition("station")
    same_date, eve = Window.partitionBy("station", "forecast_date"), Window.partitionBy("station", "run_date")
    pairs = (both.withColumn("eve", F.max(seen).over(eve))
             .withColumns({c: F.max(c).over(same_date) for c in ("temperature_maximum", "past_temperature_maximum")})
             .where(F.col("is_day").isNull() & seen.isNotNull()).drop("is_day"))
    asked = F.struct(F.col("run_date").alias("day"), F.lit(0).alias("known"), F.lit(None).cast("double").alias("error"))
    known = F.struct(F.col("forecast_date").alias("day"), F.lit(1).alias("known"), (model - seen).alias("error"))
    so_far = Window.partitionBy("station", "model", "site", "forecast_day").orderBy("event.day", "event.known").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rivals = (pairs.withColumn("event", F.explode(F.array(asked, known))).withColumn("past_error", F.avg("event.error").over(so_far))
              .where("event.known = 0 and past_error is not null and past_temperature_maximum is not null and eve is not null"))

    def rmse(value):
        return F.sqrt(F.avg((value - seen) ** 2))

    return rivals.groupBy("model", "forecast_day").agg(
        F.count("*").alias("n_pairs"), rmse(model).alias("model_rmse"), rmse(model - F.col("past_error")).alias("corrected_rmse"),
        rmse(F.col("past_temperature_maximum")).alias("climatology_rmse"), rmse(F.col("eve")).alias("persistence_rmse"))


def past_errors(samples: DataFrame, daily: DataFrame, before) -> DataFrame:
    """Per model, site and lead day: mean error of the maximum temperature over forecasts for dates before ``before``."""
    error = F.col("model_temperature_maximum") - F.col("temperature_maximum")
    known = forecast_pairs(samples.where(F.col("forecast_date") < date_lit(before)), daily.where(F.col("date") < date_lit(before)))
    return known.where(error.isNotNull()).groupBy("model", "site", "forecast_day").agg(F.avg(error).alias("past_error"))


def corrected_forecast(samples: DataFrame, errors: DataFrame, models=("GFS", "ECMWF")) -> DataFrame:
    """Per site and date of one run: each model's maximum temperature less its past error, and the mean of both.

    ``samples`` hold the run of every model.  A model without a value or without a past error gives NULL.
    """
    freed = samples.join(errors, ["model", "site", "forecast_day"], "left").withColumn(
        "value", F.col("model_temperature_maximum") - F.col("past_error"))
    names = [f"{m.lower()}_temperature_maximum" for m in models]
    return freed.groupBy(F.col("site").alias("station"), "forecast_date", "forecast_day").agg(
        *[F.max(F.when(F.col("model") == m, F.col("value"))).alias(n) for m, n in zip(models, names)],
        F.avg("value").alias("combined_temperature_maximum"))


def verification_history(samples: DataFrame, daily: DataFrame, places: DataFrame, horizons, latest: dt.date) -> DataFrame:
    """Per analysis date, model and horizon: the errors of the station summaries over the run's first lead days.

    The run of horizon h starts h days before the analysis date, which is ``latest`` at most.  ``places`` has one row
    per located station and coordinates.  One grouping by run and station sums up all horizons.
    """
    runs = samples.where(F.col("run_datetime") == F.to_date("run_datetime").cast("timestamp_ntz"))
    pairs = forecast_pairs(runs.where(F.col("forecast_day").between(0, max(horizons))), daily)
    rows = pairs.join(places.select("station", "latitude", "longitude"), "station")
    values = ["temperature_maximum", "model_temperature_maximum", "precipitation", "model_precipitation"]

    def window(h: int):
        def of(value):
            return F.when(F.col("forecast_day") <= h, value)
        t, mt, p, mp = (F.col(v) for v in values)
        return F.struct(F.lit(int(h)).alias("horizon"), F.count(of(F.lit(1))).alias("n_days"),
                        (F.avg(of(mt)) - F.avg(of(t))).alias("tmax"),
                        (F.coalesce(F.sum(of(mp)), F.lit(0.0)) - F.coalesce(F.sum(of(p)), F.lit(0.0))).alias("precip"))

    stations = rows.groupBy("model", "run_datetime", "station", "latitude", "longitude").agg(
        F.array(*[window(h) for h in horizons]).alias("windows"))
    each = stations.select("model", "run_datetime", F.inline("windows")).where("n_days > 0").withColumn(
        "analysis_date", F.date_add(F.to_date("run_datetime"), F.col("horizon")))
    return each.where(F.col("analysis_date") <= date_lit(latest)).groupBy("analysis_date", "model", "horizon").agg(
        F.count("*").alias("n_stations"), F.count("tmax").alias("n_tmax_stations"), F.avg("tmax").alias("tmax_bias"),
        F.avg(F.abs("tmax")).alias("tmax_mae"), F.avg("precip").alias("precip_bias"), F.avg(F.abs("precip")).alias("precip_mae"))


def heat_waves(daily: DataFrame, least_temperature: float = 35.0, least_days: int = 3) -> DataFrame:
    """station, start_date, end_date and peak_temperature of every unbroken series of hot days that is long enough.

    Within a series the date and its place among the station's hot days grow together, so their difference names it.
    """
    place = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    hot = daily.where(F.col("temperature_maximum") >= least_temperature).withColumn("series", F.date_sub("date", place))
    waves = hot.groupBy("station", "series").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                                                 F.max("temperature_maximum").alias("peak_temperature"), F.count("*").alias("n"))
    return waves.where(F.col("n") >= least_days).drop("series", "n")


def heat_wave_warnings(samples: DataFrame, daily: DataFrame, least_temperature: float = 35.0, least_days: int = 3) -> DataFrame:
    """Per site, observed heat wave and model: the runs that foretold its first days, and how early the first of them was.

    ``samples`` come from ``sample_at_sites``.  Only runs made by the start of the wave with a value for each of its first
    ``least_days`` days count.  Waves meet forecasts by station and date, never run by run.
    """
    waves = heat_waves(daily, least_temperature, least_days)
    day = F.explode(F.sequence(F.lit(0), F.lit(least_days - 1))).alias("day")
    first_days = waves.select("*", day).withColumn("forecast_date", F.expr("date_add(start_date, day)"))
    told = F.col("model_temperature_maximum")
    runs = (samples.where(told.isNotNull()).join(first_days, ["station", "forecast_date"])
            .where(F.col("run_datetime") <= F.col("start_date").cast("timestamp_ntz"))
            .groupBy("site", "start_date", "end_date", "peak_temperature", "model", "run_datetime")
            .agg(F.bit_or(F.expr("shiftleft(1, day)")).alias("days"), F.min(told).alias("coolest"))
            .where(F.col("days") == (1 << least_days) - 1))
    warns = F.col("coolest") >= least_temperature
    return runs.groupBy(F.col("site").alias("station"), "start_date", "end_date", "model", "peak_temperature").agg(
        F.count("*").alias("n_runs"), F.count_if(warns).alias("n_warnings"),
        F.max(F.when(warns, lead_days("run_datetime", "start_date"))).alias("first_warning_days"))


DIFFERENCE = "forecast_day int, n_contests long, n_dates long, mean_difference double, low double, high double"


def model_difference_significance(pairs: DataFrame, models=("GFS", "ECMWF"), draws: int = 20_000) -> DataFrame:
    """Per lead day: by how much the first model's absolute error exceeds the second's, with a 95% confidence interval.

    Errors of one date are alike, so the interval comes from drawing whole dates with replacement.  Contests are
    added up by date first; a task then holds one row for each date of its lead day.  ``pairs`` need a ``site``.
    """
    def value(model):
        return F.max(F.when(F.col("model") == model, F.col("model_temperature_maximum")))

    def interval(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("forecast_date")
        n, total = days["n"].to_numpy(np.float64), days["total"].to_numpy()
        mean, dates = total.sum() / n.sum(), len(days)
        if dates == 1:
            low = high = mean
        else:
            draw, step = np.random.default_rng(20), max(1, 4_000_000 // dates)
            times = (draw.multinomial(dates, np.full(dates, 1 / dates), min(step, draws - k)) for k in range(0, draws, step))
            low, high = np.quantile(np.concatenate([(t @ total) / (t @ n) for t in times]), [0.025, 0.975])
        return pd.DataFrame([(days["forecast_day"].iloc[0], int(n.sum()), dates, mean, low, high)], columns=[c.split()[0] for c in DIFFERENCE.split(", ")])

    seen = F.col("seen")
    contests = pairs.groupBy("site", "run_datetime", "forecast_date", "forecast_day").agg(
        value(models[0]).alias("a"), value(models[1]).alias("b"), F.max("temperature_maximum").alias("seen"))
    difference = F.abs(F.col("a") - seen) - F.abs(F.col("b") - seen)
    by_date = contests.where(difference.isNotNull()).groupBy("forecast_day", "forecast_date").agg(
        F.sum(difference).alias("total"), F.count("*").alias("n"))
    return by_date.groupBy("forecast_day").applyInPandas(interval, DIFFERENCE)
