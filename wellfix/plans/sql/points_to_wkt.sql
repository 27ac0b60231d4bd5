SELECT vendor, record_id, @wkt(geom) AS geom FROM silver_records
