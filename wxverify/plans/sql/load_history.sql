-- Per load of the replica: rows copied, their date range, days and stations.
SELECT imported_at, CAST(count(*) AS BIGINT) AS n_rows, min(date) AS min_date, max(date) AS max_date,
       CAST(count(DISTINCT date) AS BIGINT) AS n_days,
       CAST(count(DISTINCT CASE WHEN length(station) >= 11 THEN station ELSE lpad(station, 11, '0') END) AS BIGINT)
           AS n_stations
FROM isd_replica GROUP BY imported_at
