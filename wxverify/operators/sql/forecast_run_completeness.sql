-- Completeness of each model run's forecast cube.
-- NaN is tested on its text form: stored NaN payloads need not compare equal to the canonical NaN.
WITH f AS (
    SELECT 'GFS' AS model, run_datetime, forecast_date, latitude, longitude, precipitation, temperature_minimum,
           temperature_maximum FROM gfs_forecast
    UNION ALL
    SELECT 'ECMWF', run_datetime, forecast_date, latitude, longitude, precipitation, temperature_minimum,
           temperature_maximum FROM ecmwf_forecast),
runs AS (
    SELECT model, run_datetime, count(*) AS n_rows,
           count(DISTINCT (forecast_date, latitude, longitude)) AS n_keys,
           count(DISTINCT forecast_date) AS n_dates, count(DISTINCT latitude) AS n_latitudes,
           count(DISTINCT longitude) AS n_longitudes,
           sum(CASE WHEN precipitation IS NULL OR (lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) OR temperature_minimum IS NULL
                         OR (lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) OR temperature_maximum IS NULL OR (lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan'))
                    THEN 1 ELSE 0 END) AS n_missing_values,
           max(CAST(floor(date_diff('second', run_datetime, CAST(forecast_date AS TIMESTAMP)) / 86400e0) AS INTEGER))
               AS max_lead
    FROM f GROUP BY 1, 2)
SELECT model, run_datetime, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_dates AS BIGINT) AS n_dates,
       CAST(n_latitudes AS BIGINT) AS n_latitudes, CAST(n_longitudes AS BIGINT) AS n_longitudes,
       CAST(n_dates * n_latitudes * n_longitudes - n_keys AS BIGINT) AS missing_cells,
       CAST(n_missing_values AS BIGINT) AS n_missing_values, max_lead,
       (max_lead = 15 AND n_dates = 16 AND n_dates * n_latitudes * n_longitudes - n_keys = 0) AS complete
FROM runs
