SELECT record_id, nullif(api, '') AS api, sh_lat, sh_lon, nullif(county, '') AS county,
       nullif(operator, '') AS operator,
       nullif(well_name, '') AS well_name, nullif(well_num, '') AS well_num, nullif(wellstatus, '') AS wellstatus,
       nullif(welltype, '') AS welltype
FROM occ_headers
