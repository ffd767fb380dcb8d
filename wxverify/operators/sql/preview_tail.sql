-- The last 10 replica rows by load time and id, in ascending order.
SELECT * FROM (SELECT * FROM isd_replica ORDER BY imported_at DESC, id DESC LIMIT 10) ORDER BY imported_at, id
