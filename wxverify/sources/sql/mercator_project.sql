-- Stations in Mercator metres, true scale at 39 degrees, WGS84.
WITH c AS (SELECT 6378137e0 AS a, (1e0 / 298.257223563e0) * (2e0 - 1e0 / 298.257223563e0) AS e2),
k AS (SELECT a, e2, sqrt(e2) AS e, cos(radians(39e0)) / sqrt(1e0 - e2 * sin(radians(39e0)) ^ 2) AS k FROM c)
SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station,
       a * k * radians(longitude) AS x,
       a * k * (asinh(tan(radians(latitude))) - e * atanh(e * sin(radians(latitude)))) AS y
FROM weather_stations, k
