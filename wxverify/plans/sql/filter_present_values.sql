-- Spline input points per variable: summary rows with both values.
WITH horizons AS (
    SELECT h AS horizon, CAST(DATE '2024-06-25' - h AS TIMESTAMP) AS run_datetime
    FROM (VALUES (1), (2), (5), (7), (10), (15)) t(h)),
forecast AS (
    SELECT 'GFS' AS model, run_datetime, latitude, longitude FROM gfs_forecast WHERE run_datetime IN (SELECT run_datetime FROM horizons)
    UNION ALL
    SELECT 'ECMWF', run_datetime, latitude, longitude FROM ecmwf_forecast WHERE run_datetime IN (SELECT run_datetime FROM horizons)),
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
    SELECT a.model, a.run_datetime, s.station, s.latitude, s.longitude, a.node_latitude, o.node_longitude
    FROM node_lat a JOIN node_lon o USING (model, run_datetime, raw_station) JOIN stations s USING (raw_station)),
vals AS (
    SELECT 'GFS' AS model, run_datetime, forecast_date, latitude, longitude,
           CASE WHEN lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation END AS p,
           CASE WHEN lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_minimum END AS tmin,
           CASE WHEN lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_maximum END AS tmax
    FROM gfs_forecast WHERE run_datetime IN (SELECT run_datetime FROM horizons)
    UNION ALL
    SELECT 'ECMWF', run_datetime, forecast_date, latitude, longitude,
           CASE WHEN lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE precipitation END
             * CASE WHEN lower(CAST(precipitation_unit_multiplier AS VARCHAR)) IN ('nan', '-nan') THEN NULL
                    ELSE precipitation_unit_multiplier END,
           CASE WHEN lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_minimum END,
           CASE WHEN lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE temperature_maximum END
    FROM ecmwf_forecast WHERE run_datetime IN (SELECT run_datetime FROM horizons)),
run_dates AS (SELECT DISTINCT model, run_datetime, forecast_date FROM vals),
samples AS (
    SELECT n.model, n.station, n.run_datetime, d.forecast_date,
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
    WHERE date >= DATE '2024-06-01' AND temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
      AND precipitation IS NOT NULL AND precipitation <> 99.9e0
    GROUP BY 1, 2),
day_max AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date, (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS tmax
    FROM isd_daily WHERE temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0 GROUP BY 1, 2),
clim AS (SELECT station, CAST(dayofyear(date) AS INTEGER) AS doy, avg(tmax) AS clim_temperature_maximum,
                count(*) AS n_days FROM day_max GROUP BY 1, 2),
observations AS (
    SELECT d.station, d.date, d.temperature_maximum, d.temperature_minimum, d.precipitation,
           CAST(dayofyear(d.date) AS INTEGER) AS doy, c.clim_temperature_maximum, c.n_days AS n_clim_days
    FROM daily d JOIN clim c ON c.station = d.station AND c.doy = CAST(dayofyear(d.date) AS INTEGER)),
windowed AS (SELECT s.*, h.horizon FROM samples s JOIN horizons h USING (run_datetime)
             WHERE s.forecast_day BETWEEN 0 AND h.horizon),
paired AS (
    SELECT s.model, o.station, o.date, s.forecast_day, o.temperature_maximum, o.precipitation,
           o.clim_temperature_maximum, s.model_temperature_maximum, s.model_precipitation, s.horizon
    FROM observations o JOIN windowed s ON s.station = o.station AND s.forecast_date = o.date),
edges AS (
    SELECT region_id, admin, name, name_en, longitude AS x1, latitude AS y1,
           coalesce(lead(longitude) OVER w, first_value(longitude) OVER wall) AS x2,
           coalesce(lead(latitude) OVER w, first_value(latitude) OVER wall) AS y2
    FROM admin_regions WHERE admin = 'Tavoria'
    WINDOW w AS (PARTITION BY region_id, ring ORDER BY seq),
           wall AS (PARTITION BY region_id, ring ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
points AS (
    SELECT station AS raw_station, CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, longitude AS px, latitude AS py
    FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
tests AS (
    SELECT p.*, e.region_id,
           ((e.y1 > p.py) <> (e.y2 > p.py)) AND (p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) AS crosses,
           ((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) = 0
             AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
             AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS on_edge
    FROM points p JOIN edges e ON p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
located AS (
    SELECT l.*, a.admin, a.name, a.name_en
    FROM (SELECT raw_station, station, px, py, region_id,
                 sum(CASE WHEN crosses THEN 1 ELSE 0 END) % 2 = 1 AS odd, bool_or(on_edge) AS edge
          FROM tests GROUP BY ALL) l
    JOIN (SELECT region_id, max(admin) AS admin, max(name) AS name, max(name_en) AS name_en
          FROM admin_regions GROUP BY region_id) a USING (region_id)),
located_stations AS (
    SELECT station, py AS latitude, px AS longitude, region_id, name, name_en AS state FROM located WHERE odd AND NOT edge),
attributed AS (
    SELECT p.model, p.horizon, p.station, p.date, l.state, l.latitude, l.longitude, p.forecast_day, p.temperature_maximum,
           p.precipitation, p.clim_temperature_maximum, p.model_temperature_maximum, p.model_precipitation
    FROM paired p JOIN located_stations l ON l.station = p.station),
summary AS (
    SELECT model, horizon, station, latitude, longitude,
           coalesce(sum(precipitation), 0) AS precipitation, coalesce(sum(model_precipitation), 0) AS model_precipitation,
           avg(temperature_maximum) AS temperature_maximum, avg(clim_temperature_maximum) AS clim_temperature_maximum,
           avg(model_temperature_maximum) AS model_temperature_maximum, CAST(count(*) AS BIGINT) AS n_days,
           CAST(count(model_temperature_maximum) AS BIGINT) AS n_model_days
    FROM attributed GROUP BY model, horizon, station, latitude, longitude)
SELECT model, horizon, 'precipitation' AS variable, station, latitude, longitude, precipitation AS observed,
       model_precipitation AS modelled
FROM summary WHERE precipitation IS NOT NULL AND model_precipitation IS NOT NULL
UNION ALL
SELECT model, horizon, 'tmax', station, latitude, longitude, temperature_maximum, model_temperature_maximum
FROM summary WHERE temperature_maximum IS NOT NULL AND model_temperature_maximum IS NOT NULL
