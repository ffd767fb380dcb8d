-- Vertex rows of one country's provinces.
SELECT region_id, admin, name, name_en, ring, seq, longitude, latitude FROM admin_regions WHERE admin = 'Tavoria'
