SELECT * REPLACE (@wkt(geom) AS geom) FROM silver_records
