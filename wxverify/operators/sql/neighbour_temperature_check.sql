-- Per station: how far its daily maximum temperatures lie from the mean of its neighbours within 50 km.
WITH daily AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date,
           (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS temperature_maximum,
           (min(CASE WHEN temperature_minimum = 9999.9e0 THEN NULL ELSE temperature_minimum END) - 32e0) * 5e0 / 9e0
               AS temperature_minimum,
           sum(precipitation) * 25.4e0 AS precipitation
    FROM isd_daily
    WHERE date >= DATE '1900-01-01' AND temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
      AND precipitation IS NOT NULL AND precipitation <> 99.9e0
    GROUP BY 1, 2),
sites AS (SELECT station AS site, CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, radians(latitude) AS lat, radians(longitude) AS lon
          FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
    SELECT a.site, a.station, b.station AS other FROM sites a JOIN sites b ON a.station <> b.station
    WHERE 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)) <= 50),
means AS (SELECT n.site, n.station, d.date, avg(d.temperature_maximum) AS mean
          FROM near n JOIN daily d ON d.station = n.other GROUP BY ALL HAVING mean IS NOT NULL)
SELECT m.site AS station, (SELECT count(*) FROM near n WHERE n.site = m.site) AS n_neighbours, count(*) AS n_days,
       avg(d.temperature_maximum - m.mean) AS mean_departure, avg(abs(d.temperature_maximum - m.mean)) AS mean_abs_departure
FROM means m JOIN daily d USING (station, date) WHERE d.temperature_maximum IS NOT NULL GROUP BY m.site
