-- Per station and date of the newest complete run: both models freed of their past error there, and combined.
WITH forecast AS (
    SELECT 'GFS' AS model, run_datetime, latitude, longitude FROM gfs_forecast 
    UNION ALL
    SELECT 'ECMWF', run_datetime, latitude, longitude FROM ecmwf_forecast ),
lat_axis AS (SELECT DISTINCT model, run_datetime, latitude AS v FROM forecast),
lon_axis AS (SELECT DISTINCT model, run_datetime, longitude AS v FROM forecast),
stations AS (
    SELECT station AS raw_station, CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, latitude, longitude
    FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
node_lat AS (
    SELECT a.model, a.run_datetime, s.raw_station,
           first(a.v ORDER BY abs(s.latitude - a.v), a.v DESC) AS node_latitude
    FROM stations s, lat_axis a GROUP BY ALL),
node_lon AS (
    SELECT a.model, a.run_datetime, s.raw_station,
           first(a.v ORDER BY abs(s.longitude - a.v), a.v DESC) AS node_longitude
    FROM stations s, lon_axis a GROUP BY ALL),
nearest AS (
    SELECT a.model, a.run_datetime, raw_station, s.station, s.latitude, s.longitude, a.node_latitude, o.node_longitude
    FROM node_lat a JOIN node_lon o USING (model, run_datetime, raw_station) JOIN stations s USING (raw_station)),
vals AS (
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
run_dates AS (SELECT DISTINCT model, run_datetime, forecast_date FROM vals),
samples AS (
    SELECT n.model, n.raw_station, n.station, n.run_datetime, d.forecast_date,
           CAST(floor(date_diff('second', n.run_datetime, CAST(d.forecast_date AS TIMESTAMP)) / 86400e0) AS INTEGER)
               AS forecast_day,
           n.node_latitude, n.node_longitude, v.p AS model_precipitation,
           v.tmin - 273.15e0 AS model_temperature_minimum, v.tmax - 273.15e0 AS model_temperature_maximum
    FROM nearest n JOIN run_dates d USING (model, run_datetime)
    LEFT JOIN vals v ON v.model = n.model AND v.run_datetime = n.run_datetime AND v.forecast_date = d.forecast_date
                    AND v.latitude = n.node_latitude AND v.longitude = n.node_longitude),
daily AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date,
           (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS temperature_maximum,
           (min(CASE WHEN temperature_minimum = 9999.9e0 THEN NULL ELSE temperature_minimum END) - 32e0) * 5e0 / 9e0
               AS temperature_minimum,
           sum(precipitation) * 25.4e0 AS precipitation
    FROM isd_daily
    WHERE date >= DATE '1900-01-01' AND temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
      AND precipitation IS NOT NULL AND precipitation <> 99.9e0
    GROUP BY 1, 2),
past AS (
    SELECT s.model, s.raw_station, s.forecast_day, avg(s.model_temperature_maximum - o.temperature_maximum) AS error
    FROM samples s JOIN daily o ON o.station = s.station AND o.date = s.forecast_date
    WHERE s.forecast_date < DATE '2024-06-28' GROUP BY ALL),
freed AS (
    SELECT s.*, s.model_temperature_maximum - p.error AS value
    FROM samples s LEFT JOIN past p USING (model, raw_station, forecast_day) WHERE s.run_datetime = TIMESTAMP '2024-06-28')
SELECT raw_station AS station, forecast_date, forecast_day, max(value) FILTER (model = 'GFS') AS gfs_temperature_maximum,
       max(value) FILTER (model = 'ECMWF') AS ecmwf_temperature_maximum, avg(value) AS combined_temperature_maximum
FROM freed GROUP BY raw_station, forecast_date, forecast_day
