-- Raw precipitation converted to mm, one row per source row.
SELECT id, date, station, precipitation * 25.4e0 AS precipitation_mm FROM isd_daily
