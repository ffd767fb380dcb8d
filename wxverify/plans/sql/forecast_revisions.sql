-- Per model and lead day: how far forecasts for the same day moved from one daily run to the next.
WITH vals AS (
    SELECT 'GFS' AS model, run_datetime, forecast_date, latitude, longitude,
           CASE WHEN lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation END AS p,
           CASE WHEN lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_minimum END AS tmin,
           CASE WHEN lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_maximum END AS tmax
    FROM gfs_forecast 
    UNION ALL
    SELECT 'ECMWF', run_datetime, forecast_date, latitude, longitude,
           CASE WHEN lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation END
             * CASE WHEN lower(CAST(precipitation_unit_multiplier AS VARCHAR)) IN ('nan', '-nan') THEN NULL
                    ELSE precipitation_unit_multiplier END,
           CASE WHEN lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_minimum END,
           CASE WHEN lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_maximum END
    FROM ecmwf_forecast ),
moved AS (
    SELECT n.model, CAST(floor(date_diff('second', n.run_datetime, CAST(n.forecast_date AS TIMESTAMP)) / 86400e0) AS INTEGER) AS forecast_day,
           n.tmax - o.tmax AS tmax, n.p - o.p AS precip
    FROM vals n JOIN vals o ON o.model = n.model AND o.latitude = n.latitude AND o.longitude = n.longitude
                           AND o.forecast_date = n.forecast_date AND o.run_datetime = n.run_datetime - INTERVAL 1 DAY)
SELECT model, forecast_day, count(tmax) AS n_tmax, avg(tmax) AS tmax_mean_change, avg(abs(tmax)) AS tmax_mean_abs_change,
       count(precip) AS n_precip, avg(precip) AS precip_mean_change, avg(abs(precip)) AS precip_mean_abs_change
FROM moved GROUP BY model, forecast_day
