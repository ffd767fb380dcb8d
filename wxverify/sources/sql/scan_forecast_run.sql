-- Two selected runs of the model A table, NaN as NULL.
SELECT run_datetime, forecast_date, latitude, longitude,
       CASE WHEN (lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE precipitation END AS precipitation,
       CASE WHEN (lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_minimum END AS temperature_minimum,
       CASE WHEN (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_maximum END AS temperature_maximum
FROM gfs_forecast
WHERE run_datetime IN (TIMESTAMP '2024-06-10 00:00:00', TIMESTAMP '2024-06-30 00:00:00')
