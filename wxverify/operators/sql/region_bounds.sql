-- Bounding box of one country's polygons.
SELECT min(longitude) AS min_longitude, min(latitude) AS min_latitude, max(longitude) AS max_longitude,
       max(latitude) AS max_latitude, CAST(count(DISTINCT region_id) AS BIGINT) AS n_regions
FROM admin_regions WHERE admin = 'Tavoria'
