-- Brute force: per model, run and station, the closest axis value per axis (ties to the larger).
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
    SELECT a.model, a.run_datetime, s.station, s.latitude, s.longitude, a.node_latitude, o.node_longitude
    FROM node_lat a JOIN node_lon o USING (model, run_datetime, raw_station) JOIN stations s USING (raw_station))
SELECT model, run_datetime, station, node_latitude, node_longitude,
       greatest(abs(latitude - node_latitude), abs(longitude - node_longitude)) AS distance_deg
FROM nearest
