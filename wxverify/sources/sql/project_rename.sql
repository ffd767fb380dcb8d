-- One run of the model A table with model_-prefixed variables.
SELECT run_datetime, forecast_date, latitude, longitude,
       CASE WHEN (lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE precipitation END AS model_precipitation,
       CASE WHEN (lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_minimum END AS model_temperature_minimum,
       CASE WHEN (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_maximum END AS model_temperature_maximum
FROM gfs_forecast WHERE run_datetime = TIMESTAMP '2024-06-10 00:00:00'
