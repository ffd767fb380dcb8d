-- Four forecast layers of one run and day aligned on exact coordinates (full outer).
WITH g AS (SELECT latitude, longitude, CASE WHEN (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_maximum END AS tmax,
                  CASE WHEN (lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE precipitation END AS precip
           FROM gfs_forecast WHERE run_datetime = TIMESTAMP '2024-06-10 00:00:00' AND forecast_date = DATE '2024-06-12'),
e AS (SELECT latitude, longitude, CASE WHEN (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE temperature_maximum END AS tmax,
             CASE WHEN (lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE precipitation END
               * CASE WHEN (lower(CAST(precipitation_unit_multiplier AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE precipitation_unit_multiplier END AS precip
      FROM ecmwf_forecast WHERE run_datetime = TIMESTAMP '2024-06-10 00:00:00' AND forecast_date = DATE '2024-06-12'),
k AS (SELECT latitude, longitude FROM g UNION SELECT latitude, longitude FROM e)
SELECT k.latitude, k.longitude, g.tmax AS gfs_tmax, g.precip AS gfs_precip, e.tmax AS ecmwf_tmax,
       e.precip AS ecmwf_precip
FROM k LEFT JOIN g USING (latitude, longitude) LEFT JOIN e USING (latitude, longitude)
