SELECT record_id, api_uwi_unformatted AS uwi_10, api_uwi_unformatted || '0000' AS uwi_14,
       latitude AS surface_latitude, longitude AS surface_longitude, @point(longitude, latitude) AS geom,
       county, envoperator AS operator, wellname AS well_name, wellnumber AS well_number,
       envwellstatus AS well_status, 'ENV' AS vendor, TIMESTAMP '2025-07-01' AS row_created
FROM env_headers
