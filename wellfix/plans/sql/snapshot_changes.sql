WITH a AS (SELECT DISTINCT * EXCLUDE (well_name_env) FROM parquet_wkt_export WHERE uwi_10 IS NOT NULL),
     b AS (SELECT DISTINCT * EXCLUDE (well_name_env) FROM later_snapshot WHERE uwi_10 IS NOT NULL),
     changed AS MATERIALIZED (
        SELECT coalesce(a.uwi_10, b.uwi_10) AS uwi_10,
               CASE WHEN a.uwi_10 IS NULL THEN 'entered' WHEN b.uwi_10 IS NULL THEN 'left' ELSE 'moved' END AS change_kind,
               @from_wkt(a.geom_env) AS env_a, @from_wkt(a.geom_occ) AS occ_a, @from_wkt(a.geom_sp) AS sp_a,
               @from_wkt(b.geom_env) AS env_b, @from_wkt(b.geom_occ) AS occ_b, @from_wkt(b.geom_sp) AS sp_b,
               greatest(a.distance_env_occ, a.distance_env_sp, a.distance_occ_sp) AS spread_before_m,
               greatest(b.distance_env_occ, b.distance_env_sp, b.distance_occ_sp) AS spread_after_m
        FROM a FULL JOIN b ON a.uwi_10 = b.uwi_10
        WHERE [a.geom_env, a.geom_occ, a.geom_sp] IS DISTINCT FROM [b.geom_env, b.geom_occ, b.geom_sp]
     )
SELECT uwi_10, change_kind, @geodesic_m(env_a, env_b) AS env_moved_m, @geodesic_m(occ_a, occ_b) AS occ_moved_m,
       @geodesic_m(sp_a, sp_b) AS sp_moved_m, spread_before_m, spread_after_m
FROM changed
