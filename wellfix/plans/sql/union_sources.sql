SELECT record_id, uwi_10, uwi_14, surface_latitude, surface_longitude, geom.lon AS lon, geom.lat AS lat,
       county, operator, well_name, well_number, well_status, vendor, row_created
FROM silver_records
