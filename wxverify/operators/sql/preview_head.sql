-- The first 20 raw rows by id.
SELECT * FROM isd_daily ORDER BY id LIMIT 20
