-- Raw rows since the start date with present tmax and precipitation; tmin sentinel blanked.
SELECT date, id, partition_key, precipitation, station, temperature_maximum,
       CASE WHEN temperature_minimum = 9999.9e0 THEN NULL ELSE temperature_minimum END AS temperature_minimum
FROM isd_daily
WHERE date >= DATE '2024-06-01'
  AND temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
  AND precipitation IS NOT NULL AND precipitation <> 99.9e0
