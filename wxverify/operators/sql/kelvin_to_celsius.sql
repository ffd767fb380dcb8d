-- Forecast temperatures of both models in °C; NaN counts as NULL.
SELECT 'GFS' AS model, run_datetime, forecast_date, latitude, longitude,
       CASE WHEN (lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_minimum END - 273.15e0 AS temperature_minimum_c,
       CASE WHEN (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_maximum END - 273.15e0 AS temperature_maximum_c
FROM gfs_forecast
UNION ALL
SELECT 'ECMWF', run_datetime, forecast_date, latitude, longitude,
       CASE WHEN (lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_minimum END - 273.15e0,
       CASE WHEN (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_maximum END - 273.15e0
FROM ecmwf_forecast
