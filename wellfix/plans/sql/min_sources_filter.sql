SELECT uwi_10, env IS NOT NULL AS in_env, occ IS NOT NULL AS in_occ, sp IS NOT NULL AS in_sp FROM compared_wells
