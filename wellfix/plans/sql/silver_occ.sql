SELECT record_id, api AS uwi_10, api || '0000' AS uwi_14,
       sh_lat AS surface_latitude, sh_lon AS surface_longitude, @point(sh_lon, sh_lat) AS geom,
       county, operator, well_name, well_num AS well_number, wellstatus AS well_status,
       'OCC' AS vendor, TIMESTAMP '2025-07-01' AS row_created
FROM occ_headers
