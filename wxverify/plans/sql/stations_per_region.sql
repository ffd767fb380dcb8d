-- Per province of the country: stations inside, stations reporting since the start, their daily rows.
WITH edges AS (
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
days AS (SELECT station, count(*) AS n FROM daily GROUP BY station),
inside AS (SELECT DISTINCT region_id, station FROM located_stations),
counts AS (SELECT i.region_id, count(*) AS n_stations, count(d.n) AS n_reporting, coalesce(sum(d.n), 0) AS n_days
           FROM inside i LEFT JOIN days d USING (station) GROUP BY i.region_id),
provinces AS (SELECT region_id, max(name) AS name, max(name_en) AS name_en FROM admin_regions
              WHERE admin = 'Tavoria' GROUP BY region_id)
SELECT p.region_id, p.name, p.name_en AS state, CAST(coalesce(c.n_stations, 0) AS BIGINT) AS n_stations,
       CAST(coalesce(c.n_reporting, 0) AS BIGINT) AS n_reporting, CAST(coalesce(c.n_days, 0) AS BIGINT) AS n_days
FROM provinces p LEFT JOIN counts c USING (region_id)
