SELECT *, CASE WHEN coalesce(distance_env, distance_occ, distance_sp) IS NULL THEN 'not_compared'
               WHEN least(distance_env, distance_occ, distance_sp) <= 100 THEN 'agrees' ELSE 'differs' END AS verdict
FROM (SELECT repo_id, uwi, uwi_10, @geodesic_m(geom, env) AS distance_env, @geodesic_m(geom, occ) AS distance_occ,
             @geodesic_m(geom, sp) AS distance_sp
      FROM current_documents LEFT JOIN chosen_points USING (uwi_10))
