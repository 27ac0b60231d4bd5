SELECT uwi_10, @wkt(env) AS geom_env, @wkt(occ) AS geom_occ, @wkt(sp) AS geom_sp,
       distance_env_occ, distance_env_sp, distance_occ_sp, well_name_env
FROM gold_rows
