-- Raw rows dated strictly after the last loaded date.
SELECT date, id, partition_key, precipitation, station, temperature_maximum, temperature_minimum
FROM isd_daily WHERE date > DATE '2024-06-20'
