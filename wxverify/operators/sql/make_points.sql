-- Stations as WGS84 points.
SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station,
       CASE WHEN longitude IS NULL OR latitude IS NULL THEN NULL
            ELSE {'x': longitude, 'y': latitude} END AS point,
       'EPSG:4326' AS crs
FROM weather_stations
