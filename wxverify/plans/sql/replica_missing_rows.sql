-- Source ids dated up to the replica's mark that never reached the replica.
WITH mark AS (SELECT max(date) AS m FROM isd_replica)
SELECT s.id, any_value(s.date) AS date, any_value(s.station) AS station, CAST(count(*) AS BIGINT) AS source_copies
FROM isd_daily s, mark
WHERE s.date <= mark.m AND s.id NOT IN (SELECT id FROM isd_replica)
GROUP BY s.id
