SELECT vendor, record_id, geom.lon AS lon, geom.lat AS lat, CASE WHEN geom IS NOT NULL THEN 4326 END AS srid
FROM silver_records
