-- Per station and day of year: the climatology with missing-value codes averaged in, beside the clean one.
WITH days AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date, max(temperature_maximum) AS raw,
           max(temperature_maximum) FILTER (temperature_maximum <> 9999.9e0) AS clean
    FROM isd_daily GROUP BY 1, 2)
SELECT station, CAST(dayofyear(date) AS INTEGER) AS doy, avg(raw) AS raw_clim_temperature_maximum, count(raw) AS n_days,
       count(*) FILTER (raw = 9999.9e0) AS n_sentinel_days, avg((clean - 32e0) * 5e0 / 9e0) AS clim_temperature_maximum,
       (avg(raw) - 32e0) * 5e0 / 9e0 AS raw_celsius
FROM days GROUP BY 1, 2
