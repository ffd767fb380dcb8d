-- Mean daily maximum temperature per padded station and day of year over all history.
WITH daily AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date,
           (max(temperature_maximum) - 32e0) * 5e0 / 9e0 AS tmax
    FROM isd_daily
    WHERE temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
    GROUP BY 1, 2)
SELECT station, CAST(dayofyear(date) AS INTEGER) AS doy, avg(tmax) AS clim_temperature_maximum,
       CAST(count(*) AS BIGINT) AS n_days
FROM daily GROUP BY 1, 2
