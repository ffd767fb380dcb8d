-- One load's rows stamped with its UTC load time.
SELECT date, id, partition_key, precipitation, station, temperature_maximum, temperature_minimum,
       TIMESTAMPTZ '2024-06-23 00:00:00+00' AS imported_at
FROM isd_daily WHERE date > DATE '2024-06-20'
