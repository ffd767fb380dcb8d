"""Runnable jobs: each takes a session and the folder holding the input tables.

Tables are read by name (``<folder>/<name>.parquet``): ``isd_daily`` (raw
observations), ``isd_replica`` (the loader's copy), ``weather_stations``,
``gfs_forecast`` and ``ecmwf_forecast`` (two forecast models) and
``admin_regions`` (province polygons as vertex rows).  Parameters of a
deployment (country, dates, horizons, grid) live in ``Settings``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.functions import bands, dates
from wxverify.functions.ids import pad_station
from wxverify.functions.projection import mercator_x, mercator_y
from wxverify.functions import units
from wxverify.operators import cube, grid as gridops, nearest, neighbours, observations as obsops, profile, spatial
from wxverify.operators.grid import GridSpec
from wxverify.operators.spline import evaluated_long, evaluate_surfaces, fit_surfaces, surfaces_long
from wxverify.plans import archive, learned, neighbourhood, products, skill, sync, verification
from wxverify.schemas import ARRIVALS, FORECAST, FORECAST_SCALED, OBSERVATIONS_RAW, REGIONS, REPLICA
from wxverify.session import checkpoint_root, work_path
from wxverify.sources import forecast as fcsrc
from wxverify.sources import observations as obssrc
from wxverify.sources import stations as stsrc
from wxverify.sources.tables import read_table

LOG = logging.getLogger(__name__)
# Forecast tables by model name; True marks a model whose precipitation carries a unit multiplier.
MODEL_TABLES = {"GFS": ("gfs_forecast", False), "ECMWF": ("ecmwf_forecast", True)}


@dataclass(frozen=True)
class Settings:
    country: str = "Tavoria"
    obs_start: dt.date = dt.date(2024, 6, 1)
    run: dt.datetime = dt.datetime(2024, 6, 10)
    newest_run: dt.datetime = dt.datetime(2024, 6, 28)
    scan_runs: tuple = (dt.datetime(2024, 6, 10), dt.datetime(2024, 6, 30))
    start_day: int = 0
    end_day: int = 5
    analysis_date: dt.date = dt.date(2024, 6, 25)
    horizons: tuple = (1, 2, 5, 7, 10, 15)
    models: tuple = ("GFS", "ECMWF")
    grid: GridSpec = field(default_factory=lambda: GridSpec(-104.0, -95.0, 36.0, 42.0, 0.1))
    damping: float = 1e-9
    load_time: dt.datetime = dt.datetime(2024, 6, 23, tzinfo=dt.timezone.utc)
    last_date: dt.date = dt.date(2024, 6, 20)
    lat_ts: float = 39.0
    off_grid_tolerance: float = 0.5
    learn_before: dt.date = dt.date(2024, 6, 1)
    period: tuple = (dt.date(2019, 1, 1), dt.date(2024, 6, 30))
    layer_date: dt.date = dt.date(2024, 6, 12)
    preview_rows: int = 20
    tail_rows: int = 10


DEFAULT = Settings()


class Tables:
    """Lazy readers of the input tables under one folder, with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def observations(self) -> DataFrame:
        return read_table(self.spark, self.root, "isd_daily", OBSERVATIONS_RAW)

    def replica(self) -> DataFrame:
        return read_table(self.spark, self.root, "isd_replica", REPLICA)

    def arrivals(self) -> DataFrame:
        return read_table(self.spark, self.root, "isd_arrivals", ARRIVALS)

    def stations(self) -> DataFrame:
        return stsrc.scan_stations_table(read_table(self.spark, self.root, "weather_stations"))

    def regions(self) -> DataFrame:
        return read_table(self.spark, self.root, "admin_regions", REGIONS)

    def model_raw(self, model: str) -> DataFrame:
        table, scaled = MODEL_TABLES[model]
        return read_table(self.spark, self.root, table, FORECAST_SCALED if scaled else FORECAST)

    def forecasts(self, runs=None, models=None) -> DataFrame:
        models = models or list(MODEL_TABLES)
        return fcsrc.forecast_models({m: (self.model_raw(m), MODEL_TABLES[m][1]) for m in models}, runs)


# ---------------------------------------------------------------- observations

def daily_observations(spark, root, s: Settings = DEFAULT):
    """One metric row per padded station and day: max tmax and min tmin in °C, summed precipitation in mm."""
    return obsops.daily_observations(Tables(spark, root).observations())


def doy_climatology(spark, root, s: Settings = DEFAULT):
    """Per station and day of year, the mean daily maximum temperature over all history."""
    return obsops.doy_climatology(Tables(spark, root).observations())


def fahrenheit_to_celsius(spark, root, s: Settings = DEFAULT):
    """Raw observed temperatures converted to °C, one row per report."""
    o = Tables(spark, root).observations()
    return o.select("id", "date", "station", units.fahrenheit_to_celsius("temperature_maximum").alias("temperature_maximum_c"),
                    units.fahrenheit_to_celsius("temperature_minimum").alias("temperature_minimum_c"))


def inches_to_mm(spark, root, s: Settings = DEFAULT):
    """Raw observed precipitation converted to mm, one row per report."""
    o = Tables(spark, root).observations()
    return o.select("id", "date", "station", units.inches_to_mm("precipitation").alias("precipitation_mm"))


def kelvin_to_celsius(spark, root, s: Settings = DEFAULT):
    """Both models' forecast temperatures in °C, one row per grid row."""
    t = Tables(spark, root)
    frames = [t.model_raw(m).select(F.lit(m).alias("model"), "run_datetime", "forecast_date", "latitude", "longitude",
                                    units.kelvin_to_celsius("temperature_minimum").alias("temperature_minimum_c"),
                                    units.kelvin_to_celsius("temperature_maximum").alias("temperature_maximum_c"))
              for m in MODEL_TABLES]
    return frames[0].unionByName(frames[1])


def day_of_year(spark, root, s: Settings = DEFAULT):
    """Day of year (1-366) of each distinct observation date, the climatology key."""
    return Tables(spark, root).observations().select("date").distinct().select("date", dates.day_of_year("date").alias("doy"))


def filter_valid_observations(spark, root, s: Settings = DEFAULT):
    """Raw reports since the start date with usable tmax and precipitation; tmin sentinel blanked."""
    return obsops.filter_valid_observations(Tables(spark, root).observations(), s.obs_start)


def normalize_station_id(spark, root, s: Settings = DEFAULT):
    """Every raw station spelling with its 11-character padded id and its report count."""
    t = Tables(spark, root)
    return obsops.normalize_station_ids(t.observations(), t.stations())


def sort_observations(spark, root, s: Settings = DEFAULT):
    """Daily observations ordered by station and date."""
    return daily_observations(spark, root, s).orderBy("station", "date")


def preview_head(spark, root, s: Settings = DEFAULT):
    """The first rows of the raw observations by id."""
    return profile.preview_head(Tables(spark, root).observations(), s.preview_rows, ["id"])


def preview_tail(spark, root, s: Settings = DEFAULT):
    """The last rows of the replica by load time and id, in ascending order."""
    return profile.preview_tail(Tables(spark, root).replica(), s.tail_rows, ["imported_at", "id"])


def profile_table(spark, root, s: Settings = DEFAULT):
    """Per column of a forecast table: position, type, NULL-or-NaN count and row count."""
    return profile.profile_table(read_table(spark, root, "gfs_forecast"))


def table_details(spark, root, s: Settings = DEFAULT, out: str | None = None):
    """Profile of the replica; its first and last rows are written to ``first_rows`` and ``last_rows`` in ``out``."""
    details, head, tail = profile.table_details(read_table(spark, root, "isd_replica"))
    out = out or work_path(spark, "table-details")
    head.write.parquet(f"{out}/first_rows")
    tail.write.parquet(f"{out}/last_rows")
    return details


def doy_to_date(spark, root, s: Settings = DEFAULT):
    """Each climatology day of year placed on a 2023 calendar date for display."""
    clim = doy_climatology(spark, root, s)
    return clim.select("doy").distinct().select("doy", dates.doy_to_date("doy").alias("clim_date"))


def join_climatology(spark, root, s: Settings = DEFAULT):
    """Daily observations fanned out over every climatology day of their station (station-only join)."""
    o = Tables(spark, root).observations()
    daily = obsops.daily_observations(o, s.obs_start)
    return obsops.join_climatology(daily, obsops.doy_climatology(o), match="station")


def classify_bands(spark, root, s: Settings = DEFAULT):
    """Map colour bands of each day's observed tmax and precipitation."""
    d = daily_observations(spark, root, s)
    return d.select("station", "date", bands.classify("temperature_maximum", bands.TMAX_EDGES).alias("tmax_band"),
                    bands.classify("precipitation", bands.PRECIP_EDGES).alias("precip_band"))


def observation_quality_report(spark, root, s: Settings = DEFAULT):
    """Per station: raw reports, repeats, sentinels, NULLs, short ids and reporting period."""
    return obsops.observation_quality_report(Tables(spark, root).observations())


def dedupe_observations(spark, root, s: Settings = DEFAULT):
    """One row per distinct raw report with its number of copies."""
    return obsops.dedupe_observations(Tables(spark, root).observations())


def quarantine_invalid_observations(spark, root, s: Settings = DEFAULT):
    """Writes the clean and quarantine tables to a new work folder and returns the quarantined rows."""
    base = work_path(spark, "quarantine")
    obsops.split_observations(Tables(spark, root).observations(), f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def approx_station_days(spark, root, s: Settings = DEFAULT):
    """Per month: raw rows and an approximate count of reporting stations."""
    return obsops.approx_station_days(Tables(spark, root).observations())


def station_coverage(spark, root, s: Settings = DEFAULT):
    """Per listed station: reported and usable days, first and last report, listed days in the period."""
    t = Tables(spark, root)
    return obsops.station_coverage(t.stations(), t.observations(), *s.period)


def climatology_anomaly(spark, root, s: Settings = DEFAULT):
    """Departure of each station-day's tmax from its day-of-year climatology."""
    t = Tables(spark, root)
    return skill.climatology_anomaly(obsops.daily_observations(t.observations(), s.obs_start),
                                     obsops.doy_climatology(t.observations()))


def climatology_sentinel_audit(spark, root, s: Settings = DEFAULT):
    """Per station and day of year: the climatology with missing-value codes averaged in, beside the clean one."""
    return obsops.raw_climatology(Tables(spark, root).observations())


def neighbour_temperature_check(spark, root, s: Settings = DEFAULT):
    """Per station: how far its daily maximum temperatures lie from the mean of its neighbours within 50 km."""
    t = Tables(spark, root)
    return neighbours.neighbour_temperature_check(t.stations(), obsops.daily_observations(t.observations()))


def station_breakpoints(spark, root, s: Settings = DEFAULT):
    """Per station: the month in which its temperatures shifted most clearly against its neighbours."""
    t = Tables(spark, root)
    return neighbours.station_breakpoints(t.stations(), obsops.daily_observations(t.observations()))


def fill_missing_temperatures(spark, root, s: Settings = DEFAULT):
    """Per station and date: the maximum temperature, estimated from its neighbours where no usable report exists."""
    t = Tables(spark, root)
    return neighbours.fill_missing_temperatures(t.stations(), obsops.daily_observations(t.observations()))


# ---------------------------------------------------------------- geometry

def filter_country(spark, root, s: Settings = DEFAULT):
    """Vertex rows of the country's provinces."""
    return spatial.filter_country(Tables(spark, root).regions(), s.country)


def region_bounds(spark, root, s: Settings = DEFAULT):
    """Bounding box of the country's polygons, to frame its maps."""
    return spatial.region_bounds(spatial.filter_country(Tables(spark, root).regions(), s.country))


def join_points_in_polygons(spark, root, s: Settings = DEFAULT):
    """Each station with every province that strictly contains it."""
    t = Tables(spark, root)
    return spatial.join_points_in_polygons(t.stations(), t.regions())


def make_points(spark, root, s: Settings = DEFAULT):
    """Stations as WGS84 point values."""
    return spatial.make_points(Tables(spark, root).stations())


def mercator_project(spark, root, s: Settings = DEFAULT):
    """Stations in Mercator metres with true scale at the configured latitude."""
    st = Tables(spark, root).stations()
    return st.select(pad_station("station").alias("station"), mercator_x("longitude", s.lat_ts).alias("x"),
                     mercator_y("latitude", s.lat_ts).alias("y"))


def clip_grid(spark, root, s: Settings = DEFAULT):
    """Nodes of the verification grid inside or on the border of the country's provinces."""
    return verification.clipped_nodes(Tables(spark, root).regions(), s.country, s.grid)


def grid_nodes_by_region(spark, root, s: Settings = DEFAULT):
    """Each verification grid node with every province containing it or bordering it."""
    regions = spatial.filter_country(Tables(spark, root).regions(), s.country)
    return gridops.grid_nodes_by_region(gridops.regular_grid(spark, s.grid), regions)


def station_observations(spark, root, s: Settings = DEFAULT, out: str | None = None):
    """Daily observations since the start with their day-of-year climatology.

    The stations located in the country are written to ``stations`` in ``out`` (a new work folder by default).
    """
    t = Tables(spark, root)
    so = verification.station_observations(t.stations(), t.regions(), t.observations(), s.country, s.obs_start)
    so.stations.write.parquet(f"{out or work_path(spark, 'station-observations')}/stations")
    return so.observations


def stations_per_region(spark, root, s: Settings = DEFAULT):
    """Per province: stations inside, how many reported since the start, and their days."""
    t = Tables(spark, root)
    provinces = spatial.filter_country(t.regions(), s.country)
    located = spatial.join_points_in_polygons(t.stations(), provinces)
    daily = obsops.daily_observations(t.observations(), s.obs_start)
    return skill.stations_per_region(provinces, located, daily)


# ---------------------------------------------------------------- forecasts

def scan_forecast_run(spark, root, s: Settings = DEFAULT):
    """The selected runs of model A: grid keys and daily variables, NaN as NULL."""
    return fcsrc.scan_forecast_run(Tables(spark, root).model_raw("GFS"), s.scan_runs)


def scan_forecast_scaled(spark, root, s: Settings = DEFAULT):
    """The selected runs of model B with precipitation converted by its unit multiplier."""
    return fcsrc.scan_forecast_scaled(Tables(spark, root).model_raw("ECMWF"), s.scan_runs)


def project_rename(spark, root, s: Settings = DEFAULT):
    """One run of model A with model_-prefixed variables."""
    return fcsrc.project_rename(fcsrc.scan_forecast_run(Tables(spark, root).model_raw("GFS"), [s.run]))


def lead_days(spark, root, s: Settings = DEFAULT):
    """Whole lead days from each run time to each forecast date."""
    t = Tables(spark, root)
    pairs = (t.model_raw("GFS").select("run_datetime", "forecast_date")
             .unionByName(t.model_raw("ECMWF").select("run_datetime", "forecast_date")).distinct())
    return pairs.select("run_datetime", "forecast_date", dates.lead_days("run_datetime", "forecast_date").alias("forecast_day"))


def densify_cube(spark, root, s: Settings = DEFAULT):
    """The full date x latitude x longitude cube of the selected runs, with gaps marked."""
    return cube.densify_cube(Tables(spark, root).forecasts(s.scan_runs))


def forecast_run_completeness(spark, root, s: Settings = DEFAULT):
    """Per model and run: axis sizes, missing cells, missing values and completeness."""
    t = Tables(spark, root)
    raw = [t.model_raw(m).select(F.lit(m).alias("model"), "run_datetime", "forecast_date", "latitude", "longitude",
                                 "precipitation", "temperature_minimum", "temperature_maximum") for m in MODEL_TABLES]
    return cube.forecast_run_completeness(raw[0].unionByName(raw[1]))


def merge_grid_layers(spark, root, s: Settings = DEFAULT):
    """Both models' tmax and precipitation for one run and day, aligned on exact coordinates."""
    t = Tables(spark, root)
    fc = t.forecasts([s.run]).where(F.col("forecast_date") == dates.date_lit(s.layer_date))

    def layer(model, column):
        return fc.where(F.col("model") == model).select("latitude", "longitude", F.col(column).alias("value"))

    return cube.merge_grid_layers({"gfs_tmax": layer("GFS", "temperature_maximum"),
                                   "gfs_precip": layer("GFS", "precipitation"),
                                   "ecmwf_tmax": layer("ECMWF", "temperature_maximum"),
                                   "ecmwf_precip": layer("ECMWF", "precipitation")})


def join_nearest_grid(spark, root, s: Settings = DEFAULT):
    """Per model, run and station: the nearest node per axis and its distance in degrees."""
    t = Tables(spark, root)
    out = nearest.join_nearest_grid(t.stations(), t.forecasts())
    return out.select("model", "run_datetime", "station", "node_latitude", "node_longitude", "distance_deg")


def stations_off_grid(spark, root, s: Settings = DEFAULT):
    """Station-node assignments farther than the tolerance, where sampling clamps to the grid edge."""
    t = Tables(spark, root)
    return nearest.stations_off_grid(nearest.join_nearest_grid(t.stations(), t.forecasts()), s.off_grid_tolerance)


def sample_at_stations(spark, root, s: Settings = DEFAULT):
    """Both models sampled at each station's nearest node for the run, in °C and mm with lead day."""
    t = Tables(spark, root)
    return verification.sample_at_stations(t.stations(), t.forecasts([s.run])).select(*verification.SAMPLE_COLUMNS)


def filter_lead_window(spark, root, s: Settings = DEFAULT):
    """Samples of the run within the lead window."""
    return verification.filter_lead_window(sample_at_stations(spark, root, s), s.start_day, s.end_day)


def union_samples(spark, root, s: Settings = DEFAULT):
    """Both models' station samples stacked by column name."""
    t = Tables(spark, root)
    per_model = {}
    for i, m in enumerate(MODEL_TABLES):
        smp = verification.sample_at_stations(t.stations(), t.forecasts([s.run], [m])).drop("model")
        cols = smp.columns if i == 0 else list(reversed(smp.columns))
        per_model[m] = smp.select(*cols)
    return verification.union_samples(per_model)


# ---------------------------------------------------------------- verification

def _paired(spark, root, s: Settings, located_only: bool, days: tuple | None = None, models=None):
    t = Tables(spark, root)
    start, end = s.obs_start, None
    if days is not None:
        first, end = (s.run.date() + dt.timedelta(days=d) for d in days)
        start = max(start, first)
    so = verification.station_observations(t.stations(), t.regions(), t.observations(), s.country, start, end)
    stations = verification.stations_located_in(t.stations(), so.stations) if located_only else t.stations()
    samples = verification.sample_at_stations(stations, t.forecasts([s.run], models))
    return verification.join_observed_forecast(so.observations, samples), so


def join_observed_forecast(spark, root, s: Settings = DEFAULT):
    """Daily observations paired with the run's samples on station and date."""
    return _paired(spark, root, s, located_only=False)[0]


def join_station_attributes(spark, root, s: Settings = DEFAULT):
    """Paired rows with each located station's province and coordinates."""
    paired, so = _paired(spark, root, s, located_only=True)
    return verification.join_station_attributes(paired, so.stations)


def _window_rows(spark, root, s: Settings, models=None):
    """As ``join_station_attributes``, reading only what the lead window needs."""
    paired, so = _paired(spark, root, s, True, (s.start_day, s.end_day), models)
    return verification.join_station_attributes(paired, so.stations)


def horizon_summary(spark, root, s: Settings = DEFAULT):
    """Per model and located station: observed versus forecast totals and means over the lead window."""
    return verification.horizon_summary(_window_rows(spark, root, s), s.start_day, s.end_day)


def horizons_table(spark, s: Settings = DEFAULT):
    return dates.analysis_dates(spark, s.analysis_date, s.horizons)


def verification_sweep_summary(spark, root, s: Settings = DEFAULT):
    """Per model, horizon and located station: the summary over each horizon's run and window."""
    t = Tables(spark, root)
    horizons = horizons_table(spark, s)
    runs = [dt.datetime.combine(s.analysis_date - dt.timedelta(days=h), dt.time()) for h in s.horizons]
    start = max(s.obs_start, min(runs).date())
    return verification.sweep_summary(t.stations(), t.regions(), t.observations(), t.forecasts(runs, list(s.models)),
                                      horizons, s.country, start, s.analysis_date)


def mean_latitude(spark, root, s: Settings = DEFAULT):
    """Per model and horizon: mean latitude of the summarised stations (projection true scale)."""
    return verification.mean_latitude(verification_sweep_summary(spark, root, s))


def max_difference(spark, root, s: Settings = DEFAULT):
    """Per model and horizon: largest model-minus-observed precipitation, rounded to tens."""
    return verification.max_difference(verification_sweep_summary(spark, root, s))


def symmetric_levels(spark, root, s: Settings = DEFAULT):
    """Per model and horizon: symmetric difference-map edges in steps of 10."""
    md = max_difference(spark, root, s)
    return md.select("model", "horizon", bands.symmetric_levels("rounded").alias("edges"))


def forecast_error(spark, root, s: Settings = DEFAULT):
    """Model minus observed tmax and precipitation per summarised station."""
    return verification.forecast_error(verification_sweep_summary(spark, root, s))


def filter_present_values(spark, root, s: Settings = DEFAULT):
    """Spline input points per variable: summary rows with both values."""
    return verification.filter_present_values(verification_sweep_summary(spark, root, s))


def require_usable_points(spark, root, s: Settings = DEFAULT):
    """Point counts per requested group; fails naming every group without one."""
    groups = [(m, h) for m in s.models for h in s.horizons]
    return verification.require_usable_points(verification_sweep_summary(spark, root, s), groups)


def _sweep_fit(spark, root, s: Settings):
    checkpoint_root(spark)
    summary = verification_sweep_summary(spark, root, s).checkpoint()
    verification.require_usable_points(summary, [(m, h) for m in s.models for h in s.horizons])
    return fit_surfaces(verification.spline_points(summary), s.damping)


def spline_fit(spark, root, s: Settings = DEFAULT):
    """Fitted spline surfaces per model, horizon and layer at their stations."""
    return surfaces_long(_sweep_fit(spark, root, s))


def spline_evaluate(spark, root, s: Settings = DEFAULT):
    """Each fitted surface evaluated at every clipped grid node."""
    fit = _sweep_fit(spark, root, s)
    nodes = verification.clipped_nodes(Tables(spark, root).regions(), s.country, s.grid)
    groups = [(m, h) for m in s.models for h in s.horizons]
    return evaluated_long(evaluate_surfaces(fit, nodes, groups))


def verification_grid(spark, root, s: Settings = DEFAULT, model: str = "GFS", out: str | None = None):
    """One model's four gridded layers over the lead window, clipped to the country.

    The stations behind each variable are written to ``points`` in ``out`` (a new work folder by default).
    """
    attributed = _window_rows(spark, root, s, [model])
    result = verification.verification_grid(attributed, Tables(spark, root).regions(), model, s.start_day, s.end_day,
                                            s.country, s.grid, s.damping)
    result.points.write.parquet(f"{out or work_path(spark, 'verification-grid')}/points")
    return result.grid


def verification_sweep(spark, root, s: Settings = DEFAULT):
    """Four gridded layers per model, horizon and clipped node, from one plan."""
    summary = verification_sweep_summary(spark, root, s)
    return verification.verification_sweep(summary, horizons_table(spark, s), Tables(spark, root).regions(),
                                           s.models, s.horizons, s.country, s.grid, s.damping).grid


def map_products(spark, root, s: Settings = DEFAULT):
    """Writes the banded map products (partitioned by model, run date and horizon) to a new work folder and returns them."""
    path = work_path(spark, "map-products")
    products.write_map_products(products.map_products(verification_sweep(spark, root, s)), path)
    return products.read_map_products(spark, path)


def regional_grid_error(spark, root, s: Settings = DEFAULT):
    """Per model, horizon and province: mean gridded tmax and precipitation error."""
    labels = grid_nodes_by_region(spark, root, s)
    return skill.regional_grid_error(verification_sweep(spark, root, s), labels)


def region_verification_summary(spark, root, s: Settings = DEFAULT):
    """Per model, horizon and province: mean station errors and observed precipitation."""
    t = Tables(spark, root)
    located = verification.located_stations(t.stations(), t.regions(), s.country)
    return skill.region_verification_summary(verification_sweep_summary(spark, root, s), located)


def _all_pairs(spark, root, s: Settings, located=None):
    t = Tables(spark, root)
    stations = t.stations() if located is None else verification.stations_located_in(t.stations(), located)
    samples = verification.sample_at_stations(stations, t.forecasts())
    first, last = t.forecasts().agg(F.min("forecast_date"), F.max("forecast_date")).first()
    forecast_days = t.observations().where(F.col("date").between(F.lit(first), F.lit(last)))
    return skill.forecast_pairs(samples, obsops.daily_observations(forecast_days))


def lead_time_error_profile(spark, root, s: Settings = DEFAULT):
    """Per model and lead day over every run: tmax bias, MAE, RMSE and precipitation bias."""
    return skill.lead_time_error_profile(_all_pairs(spark, root, s))


def approx_error_quantiles(spark, root, s: Settings = DEFAULT):
    """Per model and lead day: approximate 10th, 50th and 90th percentiles of the tmax error."""
    return skill.approx_error_quantiles(_all_pairs(spark, root, s))


def model_head_to_head(spark, root, s: Settings = DEFAULT):
    """Per station: how often each model's tmax forecast was closer to the observation."""
    return skill.model_head_to_head(_all_pairs(spark, root, s))


def forecast_revisions(spark, root, s: Settings = DEFAULT):
    """Per model and lead day: how far forecasts for the same day moved from one daily run to the next."""
    return archive.forecast_revisions(Tables(spark, root).forecasts())


def precipitation_event_skill(spark, root, s: Settings = DEFAULT):
    """Per model, lead day and threshold: hits, misses and false alarms of wet days, with their scores."""
    return archive.precipitation_event_skill(_all_pairs(spark, root, s))


def forecast_against_baselines(spark, root, s: Settings = DEFAULT):
    """Per model and lead day: errors of the forecast, of its corrected form, of climatology and of persistence."""
    t = Tables(spark, root)
    first, last = t.forecasts().agg(F.to_date(F.min("run_datetime")), F.max("forecast_date")).first()
    period = None if first is None else (first - dt.timedelta(days=1), last)
    return archive.forecast_against_baselines(verification.sample_at_sites(t.stations(), t.forecasts()),
                                              obsops.past_climatology(t.observations(), period))


def corrected_forecast(spark, root, s: Settings = DEFAULT):
    """Per station and date of the newest complete run: both models freed of their past error there, and combined."""
    t = Tables(spark, root)
    earlier = t.forecasts().where(F.col("run_datetime") < dates.ntz(s.newest_run))
    errors = archive.past_errors(verification.sample_at_sites(t.stations(), earlier), obsops.daily_observations(t.observations()),
                                 s.newest_run.date())
    return archive.corrected_forecast(verification.sample_at_sites(t.stations(), t.forecasts([s.newest_run])), errors, s.models)


def verification_history(spark, root, s: Settings = DEFAULT):
    """Per analysis date, model and horizon: mean station errors over the country, for every run of the archive."""
    t = Tables(spark, root)
    latest = t.observations().agg(F.max("date")).first()[0]
    located = verification.located_stations(t.stations(), t.regions(), s.country)
    samples = verification.sample_at_stations(verification.stations_located_in(t.stations(), located), t.forecasts(models=list(s.models)))
    places = located.dropDuplicates(["station", "latitude", "longitude"])
    return archive.verification_history(samples, obsops.daily_observations(t.observations()), places, s.horizons, latest)


def heat_wave_warnings(spark, root, s: Settings = DEFAULT):
    """Per station, observed heat wave and model: how many runs foretold it, and how many days ahead."""
    t = Tables(spark, root)
    return archive.heat_wave_warnings(verification.sample_at_sites(t.stations(), t.forecasts()), obsops.daily_observations(t.observations()))


def model_difference_significance(spark, root, s: Settings = DEFAULT):
    """Per lead day: the difference between both models' absolute errors with its 95% confidence interval."""
    t = Tables(spark, root)
    samples = verification.sample_at_sites(t.stations(), t.forecasts())
    return archive.model_difference_significance(skill.forecast_pairs(samples, obsops.daily_observations(t.observations())), s.models)


def precipitation_neighbourhood_skill(spark, root, s: Settings = DEFAULT):
    """Per model, horizon, threshold and width: how well forecast and observed rain agree over neighbourhoods of nodes."""
    return neighbourhood.precipitation_neighbourhood_skill(verification_sweep(spark, root, s))


def _learned_forecasts(spark, root, s: Settings):
    t = Tables(spark, root)
    daily = obsops.daily_observations(t.observations())
    samples = verification.sample_at_sites(t.stations(), t.forecasts())
    path = work_path(spark, "learned-forecasts")
    learned.learned_temperature_forecast(samples, daily, s.learn_before, s.models).write.parquet(path)
    forecasts = spark.read.parquet(path)
    return forecasts, learned.learned_forecast_skill(forecasts, daily.where(F.col("date") >= dates.date_lit(s.learn_before)), s.models)


def learned_temperature_forecast(spark, root, s: Settings = DEFAULT):
    """Per station, later run and date: a maximum temperature learned from the earlier archive.  Logs its error by lead day."""
    forecasts, errors = _learned_forecasts(spark, root, s)
    for row in errors.orderBy("forecast_day").collect():
        LOG.info("learned temperature forecast: %s", row.asDict())
    return forecasts.select("station", "run_datetime", "forecast_date", "forecast_day", "temperature_maximum")


def learned_forecast_skill(spark, root, s: Settings = DEFAULT):
    """Per lead day of the later runs: errors of the learned forecast, of each model and of their plain mean."""
    return _learned_forecasts(spark, root, s)[1]


# ---------------------------------------------------------------- loads

def observation_latency(spark, root, s: Settings = DEFAULT):
    """Per load of the replica: source rows of the dates it covered that arrived only after it, and how late."""
    t = Tables(spark, root)
    return sync.observation_latency(t.observations(), t.replica(), t.arrivals())


def scan_stations_table(spark, root, s: Settings = DEFAULT):
    """The whole station table with declared types and lower-case names."""
    return Tables(spark, root).stations()


def scan_observations_since(spark, root, s: Settings = DEFAULT):
    """Raw reports dated strictly after the last loaded date."""
    return obssrc.scan_observations_since(Tables(spark, root).observations(), s.last_date)


def high_water_mark(spark, root, s: Settings = DEFAULT):
    """Latest date already in the replica, or 1970-01-01 when it is missing or empty."""
    return sync.high_water_mark(spark, f"{root.rstrip('/')}/isd_replica.parquet")


def stamp_imported_at(spark, root, s: Settings = DEFAULT):
    """One load's rows stamped with its UTC load time."""
    return sync.stamp_imported_at(obssrc.scan_observations_since(Tables(spark, root).observations(), s.last_date),
                                  s.load_time)


def replica_upsert(spark, root, s: Settings = DEFAULT):
    """Writes the replica merged with the source by id to a new work folder in one job and returns it."""
    t = Tables(spark, root)
    path = work_path(spark, "replica-upsert")
    sync.write_table(sync.replica_upsert(t.observations(), t.replica(), s.load_time), path)
    return spark.read.schema(REPLICA).parquet(path)


def replica_duplicate_check(spark, root, s: Settings = DEFAULT):
    """Replica ids stored more than once, with copies and load times."""
    return sync.replica_duplicate_check(Tables(spark, root).replica())


def replica_missing_rows(spark, root, s: Settings = DEFAULT):
    """Source ids up to the replica's mark that the date-based load never copied."""
    t = Tables(spark, root)
    return sync.replica_missing_rows(t.observations(), t.replica())


def verification_grid_tiled(spark, root, s: Settings = DEFAULT, tile_deg: float = 2.0, overlap_deg: float = 1.0):
    """The sweep's four layers from overlapping 2-degree tile fits, blended per node."""
    from wxverify.plans.tiled import tiled_surfaces
    summary = verification_sweep_summary(spark, root, s)
    nodes = verification.clipped_nodes(Tables(spark, root).regions(), s.country, s.grid)
    groups = [(m, h) for m in s.models for h in s.horizons]
    grid = tiled_surfaces(summary, nodes, groups, tile_deg, overlap_deg, s.damping)
    run_dates = F.broadcast(horizons_table(spark, s).select("horizon", "run_date"))
    return grid.join(run_dates, "horizon").select("model", "horizon", "run_date", "iy", "ix", "latitude", "longitude",
                                                  *verification.GRID_LAYERS)


def product_catalog(spark, root, s: Settings = DEFAULT):
    """Per model, horizon and map product: title, file name, cell counts and value range."""
    return products.product_catalog(products.map_products(verification_sweep(spark, root, s)))


def load_history(spark, root, s: Settings = DEFAULT):
    """Per load of the replica: rows copied, their date range, days and stations."""
    return sync.load_history(Tables(spark, root).replica())


def lead_time_error_by_region(spark, root, s: Settings = DEFAULT):
    """Per model, lead day and province of the country: tmax bias and MAE and precipitation bias."""
    t = Tables(spark, root)
    located = verification.located_stations(t.stations(), t.regions(), s.country)
    return skill.lead_time_error_by_region(_all_pairs(spark, root, s, located), located)


def spline_cross_validation(spark, root, s: Settings = DEFAULT, folds: int = 5):
    """Per model, horizon and layer: held-out RMSE, MAE and bias of the surfaces over 5 station folds."""
    from wxverify.operators.spline import cross_validate_surfaces
    checkpoint_root(spark)
    summary = verification_sweep_summary(spark, root, s).checkpoint()
    return cross_validate_surfaces(verification.spline_points(summary), folds, s.damping)
