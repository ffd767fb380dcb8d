-- Per padded station: raw rows, repeats, sentinels, NULLs, short ids and reporting period.
WITH distinct_rows AS (
    SELECT date, id, partition_key, precipitation, station, temperature_maximum, temperature_minimum,
           count(*) AS copies
    FROM isd_daily GROUP BY ALL)
SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       CAST(sum(CASE WHEN temperature_maximum = 9999.9e0 THEN copies ELSE 0 END) AS BIGINT) AS n_tmax_sentinel,
       CAST(sum(CASE WHEN temperature_minimum = 9999.9e0 THEN copies ELSE 0 END) AS BIGINT) AS n_tmin_sentinel,
       CAST(sum(CASE WHEN precipitation = 99.9e0 THEN copies ELSE 0 END) AS BIGINT) AS n_precip_sentinel,
       CAST(sum(CASE WHEN temperature_maximum IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_tmax_null,
       CAST(sum(CASE WHEN temperature_minimum IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_tmin_null,
       CAST(sum(CASE WHEN precipitation IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_precip_null,
       CAST(sum(CASE WHEN length(station) < 11 THEN copies ELSE 0 END) AS BIGINT) AS n_unpadded,
       min(date) AS first_date, max(date) AS last_date
FROM distinct_rows GROUP BY 1
