-- Replica ids stored more than once.
SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT imported_at) AS BIGINT) AS n_loads,
       min(imported_at) AS first_imported_at, max(imported_at) AS last_imported_at,
       arg_min(date, imported_at) AS date, arg_min(station, imported_at) AS station
FROM isd_replica GROUP BY id HAVING count(*) > 1
