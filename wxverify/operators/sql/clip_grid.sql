-- Grid nodes of the verification window inside or on the border of any province of the country.
WITH edges AS (
    SELECT region_id, admin, name, name_en, longitude AS x1, latitude AS y1,
           coalesce(lead(longitude) OVER w, first_value(longitude) OVER wall) AS x2,
           coalesce(lead(latitude) OVER w, first_value(latitude) OVER wall) AS y2
    FROM admin_regions WHERE admin = 'Tavoria'
    WINDOW w AS (PARTITION BY region_id, ring ORDER BY seq),
           wall AS (PARTITION BY region_id, ring ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
points AS (
    SELECT iy, ix, CASE WHEN ix = 90 THEN -95e0 ELSE -104e0 + ix * 0.1e0 END AS px,
           CASE WHEN iy = 60 THEN 42e0 ELSE 36e0 + iy * 0.1e0 END AS py
    FROM range(61) r(iy), range(91) c(ix)),
tests AS (
    SELECT p.*, e.region_id,
           ((e.y1 > p.py) <> (e.y2 > p.py)) AND (p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)) AS crosses,
           ((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) = 0
             AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
             AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS on_edge
    FROM points p JOIN edges e ON p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
located AS (
    SELECT l.*, a.admin, a.name, a.name_en
    FROM (SELECT iy, ix, px, py, region_id,
                 sum(CASE WHEN crosses THEN 1 ELSE 0 END) % 2 = 1 AS odd, bool_or(on_edge) AS edge
          FROM tests GROUP BY ALL) l
    JOIN (SELECT region_id, max(admin) AS admin, max(name) AS name, max(name_en) AS name_en
          FROM admin_regions GROUP BY region_id) a USING (region_id))
SELECT DISTINCT iy, ix, py AS latitude, px AS longitude FROM located WHERE odd OR edge
