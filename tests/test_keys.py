"""Every keyed job returns at most one row per key, on the regular and on the dirty tables."""

import pytest
from pyspark.sql import functions as F

from wxverify import jobs

from .conftest import data_dir

KEYS = {
    "daily_observations": ["station", "date"],
    "doy_climatology": ["station", "doy"],
    "horizon_summary": ["model", "station", "longitude", "latitude"],
    "mean_latitude": ["model", "horizon"],
    "max_difference": ["model", "horizon"],
    "kelvin_to_celsius": ["model", "run_datetime", "forecast_date", "latitude", "longitude"],
    "day_of_year": ["date"],
    "filter_country": ["region_id", "ring", "seq"],
    "project_rename": ["run_datetime", "forecast_date", "latitude", "longitude"],
    "normalize_station_id": ["raw_station"],
    "sort_observations": ["station", "date"],
    "station_observations": ["station", "date"],
    "verification_grid": ["iy", "ix"],
    "verification_sweep": ["model", "horizon", "iy", "ix"],
    "verification_sweep_summary": ["model", "horizon", "station", "latitude", "longitude"],
    "table_details": ["column_name"],
    "join_points_in_polygons": ["station", "region_id"],
    "join_climatology": ["station", "date", "doy"],
    "clip_grid": ["iy", "ix"],
    "merge_grid_layers": ["latitude", "longitude"],
    "densify_cube": ["model", "run_datetime", "forecast_date", "latitude", "longitude"],
    "doy_to_date": ["doy"],
    "lead_days": ["run_datetime", "forecast_date"],
    "forecast_error": ["model", "horizon", "station", "latitude", "longitude"],
    "classify_bands": ["station", "date"],
    "symmetric_levels": ["model", "horizon"],
    "spline_fit": ["model", "horizon", "layer", "station", "latitude", "longitude"],
    "spline_evaluate": ["model", "horizon", "layer", "iy", "ix"],
    "scan_forecast_run": ["run_datetime", "forecast_date", "latitude", "longitude"],
    "scan_forecast_scaled": ["run_datetime", "forecast_date", "latitude", "longitude"],
    "replica_duplicate_check": ["id"],
    "replica_upsert": ["id"],
    "approx_error_quantiles": ["model", "forecast_day"],
    "approx_station_days": ["month"],
    "stations_per_region": ["region_id"],
    "grid_nodes_by_region": ["iy", "ix", "region_id"],
    "regional_grid_error": ["model", "horizon", "region_id"],
    "profile_table": ["column_name"],
    "climatology_anomaly": ["station", "date"],
    "lead_time_error_profile": ["model", "forecast_day"],
    "model_head_to_head": ["station"],
    "region_verification_summary": ["model", "horizon", "region_id"],
    "observation_quality_report": ["station"],
    "forecast_run_completeness": ["model", "run_datetime"],
    "replica_missing_rows": ["id"],
    "product_catalog": ["model", "horizon", "product"],
    "load_history": ["imported_at"],
    "spline_cross_validation": ["model", "horizon", "layer"],
    "forecast_revisions": ["model", "forecast_day"],
    "precipitation_event_skill": ["model", "forecast_day", "threshold"],
    "forecast_against_baselines": ["model", "forecast_day"],
    "corrected_forecast": ["station", "forecast_date"],
    "verification_history": ["analysis_date", "model", "horizon"],
    "observation_latency": ["load_date"],
    "neighbour_temperature_check": ["station"],
    "climatology_sentinel_audit": ["station", "doy"],
    "station_breakpoints": ["station"],
    "fill_missing_temperatures": ["station", "date"],
    "heat_wave_warnings": ["station", "start_date", "model"],
    "model_difference_significance": ["forecast_day"],
    "precipitation_neighbourhood_skill": ["model", "horizon", "threshold", "width"],
    "learned_temperature_forecast": ["station", "run_datetime", "forecast_date"],
    "learned_forecast_skill": ["forecast_day"],
    "lead_time_error_by_region": ["model", "forecast_day", "region_id"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_unique_key(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    dupes = df.groupBy(*KEYS[name]).count().where(F.col("count") > 1).limit(3).collect()
    assert not dupes, f"{name}: repeated keys {dupes}"
