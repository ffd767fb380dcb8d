-- Rejected raw rows with their reasons in a fixed order.
WITH tagged AS (
    SELECT *, list_concat(list_concat(
                  CASE WHEN temperature_maximum IS NULL THEN ['tmax_null'] ELSE CAST([] AS VARCHAR[]) END,
                  CASE WHEN temperature_maximum = 9999.9e0 THEN ['tmax_sentinel'] ELSE CAST([] AS VARCHAR[]) END),
              list_concat(
                  CASE WHEN precipitation IS NULL THEN ['precip_null'] ELSE CAST([] AS VARCHAR[]) END,
                  CASE WHEN precipitation = 99.9e0 THEN ['precip_sentinel'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
    FROM isd_daily)
SELECT date, id, partition_key, precipitation, station, temperature_maximum, temperature_minimum, reasons
FROM tagged WHERE len(reasons) > 0
