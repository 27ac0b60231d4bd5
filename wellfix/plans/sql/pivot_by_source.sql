SELECT w.uwi_10, e.record_id AS env_record_id, o.record_id AS occ_record_id, s.record_id AS sp_record_id,
       e.geom.lon AS env_lon, e.geom.lat AS env_lat, o.geom.lon AS occ_lon, o.geom.lat AS occ_lat,
       s.geom.lon AS sp_lon, s.geom.lat AS sp_lat
FROM (SELECT DISTINCT uwi_10 FROM silver_records) w
LEFT JOIN chosen_records e ON e.uwi_10 IS NOT DISTINCT FROM w.uwi_10 AND e.vendor = 'ENV'
LEFT JOIN chosen_records o ON o.uwi_10 IS NOT DISTINCT FROM w.uwi_10 AND o.vendor = 'OCC'
LEFT JOIN chosen_records s ON s.uwi_10 IS NOT DISTINCT FROM w.uwi_10 AND s.vendor = 'SP'
