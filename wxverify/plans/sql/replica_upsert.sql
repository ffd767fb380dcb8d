-- Replica merged with the source by id: source values, earliest stamp or the merge time.
WITH s AS (SELECT id, any_value(date) AS date, any_value(partition_key) AS partition_key,
                  any_value(precipitation) AS precipitation, any_value(station) AS station,
                  any_value(temperature_maximum) AS temperature_maximum,
                  any_value(temperature_minimum) AS temperature_minimum
           FROM isd_daily GROUP BY id),
t AS (SELECT id, arg_min(date, imported_at) AS date, arg_min(partition_key, imported_at) AS partition_key,
             arg_min(precipitation, imported_at) AS precipitation, arg_min(station, imported_at) AS station,
             arg_min(temperature_maximum, imported_at) AS temperature_maximum,
             arg_min(temperature_minimum, imported_at) AS temperature_minimum, min(imported_at) AS imported_at
      FROM isd_replica GROUP BY id)
SELECT CASE WHEN s.id IS NOT NULL THEN s.date ELSE t.date END AS date,
       coalesce(s.id, t.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN s.partition_key ELSE t.partition_key END AS partition_key,
       CASE WHEN s.id IS NOT NULL THEN s.precipitation ELSE t.precipitation END AS precipitation,
       CASE WHEN s.id IS NOT NULL THEN s.station ELSE t.station END AS station,
       CASE WHEN s.id IS NOT NULL THEN s.temperature_maximum ELSE t.temperature_maximum END AS temperature_maximum,
       CASE WHEN s.id IS NOT NULL THEN s.temperature_minimum ELSE t.temperature_minimum END AS temperature_minimum,
       coalesce(t.imported_at, TIMESTAMPTZ '2024-06-23 00:00:00+00') AS imported_at
FROM s FULL OUTER JOIN t ON s.id = t.id
