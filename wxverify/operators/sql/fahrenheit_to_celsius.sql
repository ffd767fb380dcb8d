-- Raw temperatures converted to °C, one row per source row.
SELECT id, date, station, (temperature_maximum - 32e0) * 5e0 / 9e0 AS temperature_maximum_c,
       (temperature_minimum - 32e0) * 5e0 / 9e0 AS temperature_minimum_c
FROM isd_daily
