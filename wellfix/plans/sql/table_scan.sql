SELECT uwi_10, well_name_env, distance_env_occ, distance_env_sp, distance_occ_sp FROM gold_rows
