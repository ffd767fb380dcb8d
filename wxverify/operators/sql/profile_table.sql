-- Per column of the model A table: position, type, NULL-or-NaN count and row count.
WITH c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE run_datetime IS NULL) AS run_datetime,
           count(*) FILTER (WHERE forecast_date IS NULL) AS forecast_date,
           count(*) FILTER (WHERE latitude IS NULL OR lower(CAST(latitude AS VARCHAR)) IN ('nan', '-nan')) AS latitude,
           count(*) FILTER (WHERE longitude IS NULL OR lower(CAST(longitude AS VARCHAR)) IN ('nan', '-nan')) AS longitude,
           count(*) FILTER (WHERE precipitation IS NULL
                            OR lower(CAST(precipitation AS VARCHAR)) IN ('nan', '-nan')) AS precipitation,
           count(*) FILTER (WHERE temperature_minimum IS NULL
                            OR lower(CAST(temperature_minimum AS VARCHAR)) IN ('nan', '-nan')) AS temperature_minimum,
           count(*) FILTER (WHERE temperature_maximum IS NULL
                            OR lower(CAST(temperature_maximum AS VARCHAR)) IN ('nan', '-nan')) AS temperature_maximum
    FROM gfs_forecast)
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, CAST(null_count AS BIGINT) AS null_count,
       CAST(n AS BIGINT) AS row_count
FROM c, (VALUES ('run_datetime', 1, 'timestamp_ntz'), ('forecast_date', 2, 'date'), ('latitude', 3, 'double'),
                ('longitude', 4, 'double'), ('precipitation', 5, 'double'), ('temperature_minimum', 6, 'double'),
                ('temperature_maximum', 7, 'double')) AS cols(column_name, position, data_type),
     LATERAL (SELECT CASE column_name WHEN 'run_datetime' THEN c.run_datetime WHEN 'forecast_date' THEN c.forecast_date
                      WHEN 'latitude' THEN c.latitude WHEN 'longitude' THEN c.longitude
                      WHEN 'precipitation' THEN c.precipitation WHEN 'temperature_minimum' THEN c.temperature_minimum
                      ELSE c.temperature_maximum END AS null_count)
