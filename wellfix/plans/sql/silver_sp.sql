SELECT record_id, coalesce(regulatory_api, left(api, -4)) AS uwi_10, api AS uwi_14,
       latitude AS surface_latitude, longitude AS surface_longitude, @from_nad27(longitude, latitude) AS geom,
       county_name AS county, current_operator AS operator, lease_name AS well_name, well_num AS well_number,
       final_status AS well_status, 'SP' AS vendor, TIMESTAMP '2025-07-01' AS row_created
FROM sp_headers
