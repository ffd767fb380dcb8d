-- One row per distinct raw row with its copy count.
SELECT date, id, partition_key, precipitation, station, temperature_maximum, temperature_minimum,
       CAST(count(*) AS BIGINT) AS copies
FROM isd_daily GROUP BY ALL
