-- Full date x latitude x longitude cube of two runs per model, gaps marked.
WITH f AS (
    SELECT 'GFS' AS model, run_datetime, forecast_date, latitude, longitude, CASE WHEN lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation END AS p,
           CASE WHEN lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_minimum END AS tmin, CASE WHEN lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_maximum END AS tmax
    FROM gfs_forecast WHERE run_datetime IN (TIMESTAMP '2024-06-10 00:00:00', TIMESTAMP '2024-06-30 00:00:00')
    UNION ALL
    SELECT 'ECMWF', run_datetime, forecast_date, latitude, longitude,
           CASE WHEN lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation END * CASE WHEN lower(CAST(precipitation_unit_multiplier AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation_unit_multiplier END, CASE WHEN lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_minimum END,
           CASE WHEN lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_maximum END
    FROM ecmwf_forecast WHERE run_datetime IN (TIMESTAMP '2024-06-10 00:00:00', TIMESTAMP '2024-06-30 00:00:00')),
d AS (SELECT DISTINCT model, run_datetime, forecast_date FROM f),
la AS (SELECT DISTINCT model, run_datetime, latitude FROM f),
lo AS (SELECT DISTINCT model, run_datetime, longitude FROM f)
SELECT d.model, d.run_datetime, d.forecast_date, la.latitude, lo.longitude, f.model IS NOT NULL AS present,
       f.p AS precipitation, f.tmin AS temperature_minimum, f.tmax AS temperature_maximum
FROM d JOIN la ON la.model = d.model AND la.run_datetime = d.run_datetime
JOIN lo ON lo.model = d.model AND lo.run_datetime = d.run_datetime
LEFT JOIN f ON f.model = d.model AND f.run_datetime = d.run_datetime AND f.forecast_date = d.forecast_date
           AND f.latitude = la.latitude AND f.longitude = lo.longitude
