"""Forecast verification: stations and observations, samples at stations, summaries and grids.

The sweep over models and horizons is one plan: a small horizon table joins
the samples on their run, so every (model, horizon) group is a grouping key
rather than a separate job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.bands import round_half_even_tens
from wxverify.functions.dates import lead_days
from wxverify.functions.ids import pad_station
from wxverify.functions.units import kelvin_to_celsius
from wxverify.operators.grid import GridSpec, clip_grid, regular_grid
from wxverify.operators.nearest import nearest_nodes, station_points
from wxverify.operators.observations import daily_observations, doy_climatology, join_climatology
from wxverify.operators.spatial import filter_country, join_points_in_polygons
from wxverify.operators.spline import DEFAULT_DAMPING, evaluate_surfaces, fit_surfaces
from wxverify.session import checkpoint_root

SUMMARY_VALUES = ["precipitation", "model_precipitation", "temperature_maximum", "clim_temperature_maximum",
                  "model_temperature_maximum", "n_days", "n_model_days"]
SAMPLE_COLUMNS = ["model", "station", "run_datetime", "forecast_date", "forecast_day", "node_latitude",
                  "node_longitude", "model_precipitation", "model_temperature_minimum", "model_temperature_maximum"]
GRID_LAYERS = ["tmax", "model_tmax", "precipitation", "model_precipitation"]


@dataclass
class StationObservations:
    """Located stations (one row per containing province) and daily metric observations with climatology."""
    stations: DataFrame
    observations: DataFrame


def located_stations(stations: DataFrame, regions: DataFrame, country: str) -> DataFrame:
    """Stations strictly inside a province of the country: station, state, latitude, longitude, region."""
    located = join_points_in_polygons(stations, filter_country(regions, country))
    return located.select("station", "state", "latitude", "longitude", "region_id", "admin", "name")


def station_observations(stations: DataFrame, regions: DataFrame, observations: DataFrame, country: str,
                         start, end=None) -> StationObservations:
    """Located stations, and daily observations since ``start`` joined to climatology on station and doy.

    Climatology spans the whole history; observations cover every station,
    located or not.  With an ``end``, both are computed for the days up to it only.
    """
    if end is None:
        daily, clim = daily_observations(observations, start), doy_climatology(observations)
    else:
        daily = daily_observations(observations.where(F.col("date") <= F.lit(end)), start)
        clim = doy_climatology(observations, period=(start, end))
    return StationObservations(located_stations(stations, regions, country), join_climatology(daily, clim))


def sample_at_sites(stations: DataFrame, forecast: DataFrame) -> DataFrame:
    """Model series at each station row's nearest node, per model and run, in °C and mm with lead day.

    ``forecast`` is the long model table (model, four keys, three variables),
    already limited to the wanted runs.  Each station gets every forecast date
    present anywhere in its run; a node row missing for a date gives NULLs.
    Each node that a station uses brings its whole series of a run as one row, and
    dates become rows only beside their station: what is shuffled grows with
    stations times runs, not with their dates.  ``site`` is the station's id as
    stored, which tells apart stations whose padded ids are equal.
    """
    pts = station_points(stations)
    keys = ["raw_station", "station", "latitude", "longitude"]
    run = ["model", "run_datetime"]
    node = [*run, "node_latitude", "node_longitude"]
    nodes = nearest_nodes(pts, forecast.select(*run, "latitude", "longitude"), run, keys)
    dates = forecast.select(*run, "forecast_date").distinct()
    values = forecast.withColumnRenamed("latitude", "node_latitude").withColumnRenamed("longitude", "node_longitude")
    series = (nodes.select(*node).distinct().join(dates, run).join(values, [*node, "forecast_date"], "left").groupBy(*node)
              .agg(F.collect_list(F.struct("forecast_date", "precipitation", "temperature_minimum", "temperature_maximum")).alias("series")))
    sampled = nodes.join(series, node).select(*node, "raw_station", "station", F.inline("series"))
    return sampled.select(
        "model", F.col("raw_station").alias("site"), "station", "run_datetime", "forecast_date",
        lead_days("run_datetime", "forecast_date").alias("forecast_day"),
        "node_latitude", "node_longitude",
        F.col("precipitation").alias("model_precipitation"),
        kelvin_to_celsius("temperature_minimum").alias("model_temperature_minimum"),
        kelvin_to_celsius("temperature_maximum").alias("model_temperature_maximum"))


def sample_at_stations(stations: DataFrame, forecast: DataFrame) -> DataFrame:
    """As ``sample_at_sites``, by padded station id only."""
    return sample_at_sites(stations, forecast).drop("site")


def filter_lead_window(samples: DataFrame, start_day: int, end_day: int) -> DataFrame:
    """Samples whose lead day lies in ``[start_day, end_day]``; a window ending at h covers h + 1 days."""
    return samples.where(F.col("forecast_day").between(F.lit(start_day), F.lit(end_day)))


def union_samples(frames: dict) -> DataFrame:
    """Stack per-model sample frames by column name, tagging each row with its model."""
    out = None
    for name, df in frames.items():
        part = df.withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select(*SAMPLE_COLUMNS)


def join_observed_forecast(observations: DataFrame, samples: DataFrame) -> DataFrame:
    """Inner pairing of daily observations and model samples on padded station and date.

    A ``horizon`` column on the samples (from a sweep) is carried through.
    """
    extra = ["horizon"] if "horizon" in samples.columns else []
    obs = observations.select("station", "date", "temperature_maximum", "precipitation", "clim_temperature_maximum")
    smp = samples.select("model", *extra, "station", F.col("forecast_date").alias("date"), "forecast_day",
                         "model_temperature_maximum", "model_precipitation")
    paired = obs.join(smp, ["station", "date"], "inner")
    return paired.select("model", *extra, "station", "date", "forecast_day", "temperature_maximum", "precipitation",
                         "clim_temperature_maximum", "model_temperature_maximum", "model_precipitation")


def join_station_attributes(paired: DataFrame, located: DataFrame) -> DataFrame:
    """Add each located station's province name and coordinates; one row per containing province."""
    attrs = located.select("station", "state", "latitude", "longitude")
    out = paired.join(attrs, "station", "inner")
    extra = ["horizon"] if "horizon" in paired.columns else []
    return out.select("model", *extra, "station", "date", "state", "latitude", "longitude", "forecast_day",
                      "temperature_maximum", "precipitation", "clim_temperature_maximum",
                      "model_temperature_maximum", "model_precipitation")


def summarise(rows: DataFrame, keys) -> DataFrame:
    """Per key: precipitation sums (0 when all NULL), means of the maximum temperatures, day counts."""
    clean = rows.where(F.col("station").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return clean.groupBy(*keys).agg(
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("precipitation"),
        F.coalesce(F.sum("model_precipitation"), F.lit(0.0)).alias("model_precipitation"),
        F.avg("temperature_maximum").alias("temperature_maximum"),
        F.avg("clim_temperature_maximum").alias("clim_temperature_maximum"),
        F.avg("model_temperature_maximum").alias("model_temperature_maximum"),
        F.count(F.lit(1)).alias("n_days"),
        F.count("model_temperature_maximum").alias("n_model_days"))


def horizon_summary(attributed: DataFrame, start_day: int, end_day: int) -> DataFrame:
    """Per model and located station: observed versus forecast totals and means over one lead window."""
    windowed = filter_lead_window(attributed, start_day, end_day)
    return summarise(windowed, ["model", "station", "longitude", "latitude"]).select(
        "model", "station", "longitude", "latitude", *SUMMARY_VALUES)


def stations_located_in(stations: DataFrame, located: DataFrame) -> DataFrame:
    """Station rows whose padded id is among the located stations (a semi-join, so no row repeats).

    Sampling only these gives the same attributed rows as sampling every station and joining afterwards,
    without sampling stations that lie outside the country.
    """
    located_ids = located.select(F.col("station").alias("_located")).distinct()
    return stations.join(located_ids, pad_station("station") == F.col("_located"), "left_semi")


def sweep_summary(stations: DataFrame, regions: DataFrame, observations: DataFrame, forecast: DataFrame,
                  horizons: DataFrame, country: str, obs_start, obs_end=None) -> DataFrame:
    """Per model, horizon and located station: the summary over each horizon's run and lead window.

    ``horizons`` has horizon, run_datetime, start_day and end_day; ``forecast``
    holds (at least) those runs.  Only stations located in the country are
    sampled.  ``obs_end`` is the last day of any window, if known.
    """
    so = station_observations(stations, regions, observations, country, obs_start, obs_end)
    samples = sample_at_stations(stations_located_in(stations, so.stations), forecast)
    runs = horizons.select("horizon", "run_datetime", "start_day", "end_day")
    samples = samples.join(F.broadcast(runs), "run_datetime", "inner").where(
        F.col("forecast_day").between(F.col("start_day"), F.col("end_day")))
    places = so.stations.dropDuplicates(["station", "latitude", "longitude"])  # provinces may overlap
    attributed = join_station_attributes(join_observed_forecast(so.observations, samples), places)
    return summarise(attributed, ["model", "horizon", "station", "latitude", "longitude"]).select(
        "model", "horizon", "station", "latitude", "longitude", *SUMMARY_VALUES)


def mean_latitude(summary: DataFrame, keys=("model", "horizon")) -> DataFrame:
    """Per group, the mean latitude of its summary rows: the true-scale latitude of the projection."""
    return summary.groupBy(*keys).agg(F.avg("latitude").alias("mean_latitude"),
                                      F.count("latitude").alias("n_rows"))


def max_difference(summary: DataFrame, keys=("model", "horizon")) -> DataFrame:
    """Per group, the signed maximum of model minus observed precipitation and its value rounded to tens."""
    agg = summary.groupBy(*keys).agg(F.max(F.col("model_precipitation") - F.col("precipitation")).alias("max_diff"))
    return agg.select(*keys, "max_diff", round_half_even_tens("max_diff").alias("rounded"))


def forecast_error(summary: DataFrame) -> DataFrame:
    """Model minus observed maximum temperature and precipitation per summary row."""
    return summary.select("model", "horizon", "station", "latitude", "longitude",
                          (F.col("model_temperature_maximum") - F.col("temperature_maximum")).alias("tmax_error"),
                          (F.col("model_precipitation") - F.col("precipitation")).alias("precip_error"))


def filter_present_values(summary: DataFrame, keys=("model", "horizon")) -> DataFrame:
    """Per variable, the summary rows with both an observed and a model value, as spline input points."""
    keys = list(keys)
    precip = summary.where(F.col("precipitation").isNotNull() & F.col("model_precipitation").isNotNull()).select(
        *keys, F.lit("precipitation").alias("variable"), "station", "latitude", "longitude",
        F.col("precipitation").alias("observed"), F.col("model_precipitation").alias("modelled"))
    tmax = summary.where(F.col("temperature_maximum").isNotNull()
                         & F.col("model_temperature_maximum").isNotNull()).select(
        *keys, F.lit("tmax").alias("variable"), "station", "latitude", "longitude",
        F.col("temperature_maximum").alias("observed"), F.col("model_temperature_maximum").alias("modelled"))
    return precip.unionByName(tmax)


def usable_point_counts(summary: DataFrame, groups) -> DataFrame:
    """Per requested (model, horizon) group: summary rows with a latitude (0 when the group is absent)."""
    spark = summary.sparkSession
    wanted = spark.createDataFrame([(m, int(h)) for m, h in groups], "model string, horizon int")
    counts = summary.groupBy("model", "horizon").agg(F.count("latitude").alias("n_points"))
    return wanted.join(counts, ["model", "horizon"], "left").select(
        "model", "horizon", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))


def require_usable_points(summary: DataFrame, groups) -> DataFrame:
    """The per-group point counts; raises naming every requested group without a usable point.

    The check collects one count per requested group, a table bounded by the
    request, never by the data.
    """
    counts = usable_point_counts(summary, groups)
    empty = [(r["model"], r["horizon"]) for r in counts.where("n_points = 0").collect()]
    if empty:
        names = ", ".join(f"{m} horizon {h}" for m, h in sorted(empty))
        raise ValueError(f"no station with a latitude to fit surfaces on for: {names}")
    return counts


def spline_points(summary: DataFrame) -> DataFrame:
    """Spline input points with their group's true-scale latitude (mean over all summary rows)."""
    lat_ts = mean_latitude(summary).select("model", "horizon", F.col("mean_latitude").alias("lat_ts"))
    return filter_present_values(summary).join(lat_ts, ["model", "horizon"], "inner")


@dataclass
class GridResult:
    """Gridded layers per (model, horizon, node) and the station points each variable was fitted on."""
    grid: DataFrame
    points: DataFrame


def grid_surfaces(summary: DataFrame, nodes: DataFrame, groups, damping: float = DEFAULT_DAMPING) -> GridResult:
    """Fit and evaluate the four layers of each group on the given (clipped) nodes.

    One row per group and node; a layer without points is NULL.  The summary
    is checkpointed to the shared checkpoint folder first: the usable-point
    check and the fit both read it, and the cut lineage means a lost executor
    never recomputes the joins behind it.  The evaluated surfaces are
    checkpointed too, so products that read the grid more than once never
    repeat the Python solve.
    """
    checkpoint_root(summary.sparkSession)
    summary = summary.checkpoint()
    require_usable_points(summary, groups)
    points = spline_points(summary)
    fit = fit_surfaces(points, damping)
    evaluated = evaluate_surfaces(fit, nodes, groups).checkpoint()

    def pick(variable: str, which: str):
        return F.max(F.when(F.col("variable") == variable, F.col(which)))

    # Every requested group passed the usable-point check and precipitation totals are never NULL, so the
    # precipitation surface covers every node of every group: the evaluated rows already hold the full grid.
    grid = evaluated.groupBy("model", "horizon", "iy", "ix").agg(
        F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
        pick("tmax", "value_observed").alias("tmax"), pick("tmax", "value_modelled").alias("model_tmax"),
        pick("precipitation", "value_observed").alias("precipitation"),
        pick("precipitation", "value_modelled").alias("model_precipitation"))
    return GridResult(grid.select("model", "horizon", "iy", "ix", "latitude", "longitude", *GRID_LAYERS),
                      points.select("model", "horizon", "variable", "station", "latitude", "longitude"))


def clipped_nodes(regions: DataFrame, country: str, spec: GridSpec) -> DataFrame:
    spark = regions.sparkSession
    return clip_grid(regular_grid(spark, spec), filter_country(regions, country))


def verification_grid(attributed: DataFrame, regions: DataFrame, model: str, start_day: int, end_day: int,
                      country: str, spec: GridSpec, damping: float = DEFAULT_DAMPING) -> GridResult:
    """One model's four gridded surfaces over a lead window, clipped to the country."""
    summary = horizon_summary(attributed.where(F.col("model") == model), start_day, end_day) \
        .withColumn("horizon", F.lit(int(end_day)))
    nodes = clipped_nodes(regions, country, spec)
    result = grid_surfaces(summary, nodes, [(model, end_day)], damping)
    return GridResult(result.grid.drop("model", "horizon"), result.points)


def verification_sweep(summary: DataFrame, horizons: DataFrame, regions: DataFrame, models, horizon_values,
                       country: str, spec: GridSpec, damping: float = DEFAULT_DAMPING) -> GridResult:
    """All model and horizon grids from one plan, keyed by model and horizon, with the run date."""
    groups = [(m, int(h)) for m in models for h in horizon_values]
    nodes = clipped_nodes(regions, country, spec)
    result = grid_surfaces(summary, nodes, groups, damping)
    run_dates = F.broadcast(horizons.select("horizon", "run_date"))
    grid = result.grid.join(run_dates, "horizon", "inner").select(
        "model", "horizon", "run_date", "iy", "ix", "latitude", "longitude", *GRID_LAYERS)
    return GridResult(grid, result.points)
