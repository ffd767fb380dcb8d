-- Per listed station: reported and usable days, first and last report, listed days in the period.
WITH raw_days AS (
    SELECT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END AS station, date,
           max(CASE WHEN temperature_maximum IS NOT NULL AND temperature_maximum <> 9999.9e0
                     AND precipitation IS NOT NULL AND precipitation <> 99.9e0 THEN 1 ELSE 0 END) AS valid
    FROM isd_daily GROUP BY 1, 2),
per_station AS (
    SELECT station, count(*) AS n_report_days, sum(valid) AS n_valid_days, min(date) AS first_date,
           max(date) AS last_date
    FROM raw_days GROUP BY station)
SELECT CASE WHEN length(w.station) >= 11 THEN w.station ELSE lpad(w.station, 11, '0') END AS station,
       CAST(coalesce(p.n_report_days, 0) AS BIGINT) AS n_report_days,
       CAST(coalesce(p.n_valid_days, 0) AS BIGINT) AS n_valid_days,
       p.first_date, p.last_date,
       CAST(greatest(coalesce(date_diff('day', greatest(w.begin_date, DATE '2019-01-01'),
                                        least(w.end_date, DATE '2024-06-30')) + 1, 0), 0) AS BIGINT) AS listed_days
FROM weather_stations w
LEFT JOIN per_station p
  ON p.station = CASE WHEN length(w.station) >= 11 THEN w.station ELSE lpad(w.station, 11, '0') END
