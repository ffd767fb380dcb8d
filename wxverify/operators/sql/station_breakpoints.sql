-- Per station: the month in which its temperatures shifted most clearly against its neighbours.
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
          FROM near n JOIN daily d ON d.station = n.other GROUP BY ALL),
months AS (SELECT m.site, CAST(date_trunc('month', m.date) AS DATE) AS month, avg(d.temperature_maximum - m.mean) AS x
           FROM means m JOIN daily d USING (station, date) GROUP BY ALL),
scores AS (SELECT site, month, x, (x - avg(x) OVER w) / stddev_pop(x) OVER w AS z, count(*) OVER w AS n
           FROM months WHERE site IN (SELECT site FROM months GROUP BY site HAVING max(x) - min(x) > 0.000001)
           WINDOW w AS (PARTITION BY site)),
breaks AS (SELECT b.site, b.n, b.month, count(*) FILTER (WHERE o.month < b.month) AS k,
                  avg(o.z) FILTER (WHERE o.month < b.month) AS a, avg(o.z) FILTER (WHERE o.month >= b.month) AS b,
                  avg(o.x) FILTER (WHERE o.month >= b.month) - avg(o.x) FILTER (WHERE o.month < b.month) AS shift
           FROM scores b JOIN scores o USING (site) GROUP BY ALL HAVING k > 0),
tested AS (SELECT *, k * a ^ 2 + (n - k) * b ^ 2 AS statistic FROM breaks)
SELECT site AS station, n AS n_months, month AS break_month, shift, statistic FROM tested
QUALIFY row_number() OVER (PARTITION BY site ORDER BY round(statistic, 9) DESC, month) = 1
