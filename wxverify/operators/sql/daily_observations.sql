-- One metric row per padded station and date from valid raw reports.
SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station,
       date,
       (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS temperature_maximum,
       (min(CASE WHEN temperature_minimum = 9999.9e0 THEN NULL ELSE temperature_minimum END) - 32e0) * 5e0 / 9e0
           AS temperature_minimum,
       sum(precipitation) * 25.4e0 AS precipitation
FROM isd_daily
WHERE temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
  AND precipitation IS NOT NULL AND precipitation <> 99.9e0
GROUP BY 1, 2
