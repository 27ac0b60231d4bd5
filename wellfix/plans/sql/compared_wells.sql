SELECT *,
       @geodesic_m(env, occ) AS distance_env_occ,
       @geodesic_m(env, sp) AS distance_env_sp,
       @geodesic_m(occ, sp) AS distance_occ_sp
FROM chosen_points
WHERE (env IS NOT NULL)::INT + (occ IS NOT NULL)::INT + (sp IS NOT NULL)::INT >= 2
