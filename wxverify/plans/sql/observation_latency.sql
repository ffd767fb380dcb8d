-- Per load of the replica: source rows of the dates it covered that arrived only after it, and how late.
WITH loads AS (
    SELECT CAST(imported_at AS DATE) AS load_date, min(imported_at) AS loaded_at, max(date) AS last FROM isd_replica GROUP BY 1),
spans AS (SELECT *, coalesce((SELECT max(e.last) FROM loads e WHERE e.load_date < l.load_date), DATE '0001-01-01') AS after FROM loads l),
source AS (SELECT id, min(date) AS date FROM isd_daily GROUP BY id),
arrived AS (SELECT id, min(arrived_at) AS arrived_at FROM isd_arrivals GROUP BY id),
found AS (SELECT s.load_date, s.loaded_at, r.id, a.arrived_at,
                 CASE WHEN a.arrived_at > s.loaded_at THEN (epoch_us(a.arrived_at) - epoch_us(s.loaded_at)) / 3.6e9 END AS late
          FROM spans s LEFT JOIN source r ON r.date > s.after AND r.date <= s.last LEFT JOIN arrived a USING (id))
SELECT load_date, loaded_at, count(id) AS n_rows, count(late) AS n_late, count(id) FILTER (arrived_at IS NULL) AS n_unknown,
       avg(late) AS mean_delay_hours, max(late) AS max_delay_hours
FROM found GROUP BY load_date, loaded_at
