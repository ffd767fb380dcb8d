-- Daily observations since the start fanned out over all climatology days of the same station.
WITH daily AS (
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
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date,
           (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS tmax
    FROM isd_daily WHERE temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0 GROUP BY 1, 2),
clim AS (SELECT station, CAST(dayofyear(date) AS INTEGER) AS doy, avg(tmax) AS clim_temperature_maximum
         FROM day_max GROUP BY 1, 2)
SELECT d.station, d.date, d.temperature_maximum, d.temperature_minimum, d.precipitation, c.doy,
       c.clim_temperature_maximum, CAST(DATE '2023-01-01' + (c.doy - 1) AS DATE) AS clim_date
FROM daily d JOIN clim c ON c.station = d.station
