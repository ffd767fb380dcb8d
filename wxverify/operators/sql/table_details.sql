-- Per column of the replica: position, type, NULL-or-NaN count and row count.
WITH c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE date IS NULL) AS date,
           count(*) FILTER (WHERE id IS NULL) AS id,
           count(*) FILTER (WHERE partition_key IS NULL) AS partition_key,
           count(*) FILTER (WHERE precipitation IS NULL
                            OR lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) AS precipitation,
           count(*) FILTER (WHERE station IS NULL) AS station,
           count(*) FILTER (WHERE temperature_maximum IS NULL
                            OR lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) AS temperature_maximum,
           count(*) FILTER (WHERE temperature_minimum IS NULL
                            OR lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) AS temperature_minimum,
           count(*) FILTER (WHERE imported_at IS NULL) AS imported_at
    FROM isd_replica)
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, CAST(null_count AS BIGINT) AS null_count,
       CAST(n AS BIGINT) AS row_count
FROM c, (VALUES ('date', 1, 'date'), ('id', 2, 'bigint'), ('partition_key', 3, 'string'),
                ('precipitation', 4, 'double'), ('station', 5, 'string'), ('temperature_maximum', 6, 'double'),
                ('temperature_minimum', 7, 'double'), ('imported_at', 8, 'timestamp')) AS cols(column_name, position, data_type),
     LATERAL (SELECT CASE column_name WHEN 'date' THEN c.date WHEN 'id' THEN c.id
                      WHEN 'partition_key' THEN c.partition_key WHEN 'precipitation' THEN c.precipitation
                      WHEN 'station' THEN c.station WHEN 'temperature_maximum' THEN c.temperature_maximum
                      WHEN 'temperature_minimum' THEN c.temperature_minimum ELSE c.imported_at END AS null_count)
