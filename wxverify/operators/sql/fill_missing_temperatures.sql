-- Per station and date: the maximum temperature, estimated from neighbours where no usable report exists.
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
    SELECT a.site, a.station, b.site AS neighbour, b.station AS other FROM sites a JOIN sites b ON a.station <> b.station
    WHERE 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)) <= 50),
offsets AS (SELECT n.site, n.neighbour, n.other, avg(a.temperature_maximum - b.temperature_maximum) AS shift
            FROM near n JOIN daily a USING (station) JOIN daily b ON b.station = n.other AND b.date = a.date GROUP BY ALL),
estimates AS (SELECT o.site, d.date, avg(d.temperature_maximum + o.shift) AS value, count(*) AS n
              FROM offsets o JOIN daily d ON d.station = o.other GROUP BY ALL),
spans AS (SELECT s.site, s.station, min(d.date) AS first, max(d.date) AS last FROM sites s JOIN daily d USING (station) GROUP BY ALL),
days AS (SELECT site, station, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT y.site AS station, y.date, coalesce(d.temperature_maximum, e.value) AS temperature_maximum, d.station IS NULL AS estimated,
       CASE WHEN d.station IS NULL THEN coalesce(e.n, 0) ELSE 0 END AS n_neighbours
FROM days y LEFT JOIN daily d ON d.station = y.station AND d.date = y.date LEFT JOIN estimates e ON e.site = y.site AND e.date = y.date
