-- Every raw station spelling, its padded form and its observation row count.
WITH spellings AS (
    SELECT station FROM isd_daily WHERE station IS NOT NULL
    UNION
    SELECT station FROM weather_stations WHERE station IS NOT NULL),
counts AS (SELECT station, count(*) AS n FROM isd_daily WHERE station IS NOT NULL GROUP BY station)
SELECT s.station AS raw_station,
       CASE WHEN length(s.station) >= 11 THEN s.station ELSE lpad(s.station, 11, '0') END AS station,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM spellings s LEFT JOIN counts c ON c.station = s.station
