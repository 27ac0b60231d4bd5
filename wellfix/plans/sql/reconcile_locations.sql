SELECT uwi_10, env.lon AS env_lon, env.lat AS env_lat, occ.lon AS occ_lon, occ.lat AS occ_lat,
       sp.lon AS sp_lon, sp.lat AS sp_lat, distance_env_occ, distance_env_sp, distance_occ_sp, well_name_env
FROM gold_rows
