SELECT uwi_10, env.lon AS env_lon, env.lat AS env_lat, occ.lon AS occ_lon, occ.lat AS occ_lat,
       sp.lon AS sp_lon, sp.lat AS sp_lat, @geodesic_m(env, occ) AS distance_env_occ,
       @geodesic_m(env, sp) AS distance_env_sp, @geodesic_m(occ, sp) AS distance_occ_sp,
       uwi_10 IN (SELECT uwi_10 FROM compared_revisions) AS revised
FROM (SELECT uwi_10,
             any_value(@point(lon, lat)) FILTER (vendor = 'ENV') AS env,
             any_value(@point(lon, lat)) FILTER (vendor = 'OCC') AS occ,
             any_value(@point(lon, lat)) FILTER (vendor = 'SP') AS sp
      FROM merge_revisions WHERE vendor IN ('ENV', 'OCC', 'SP') GROUP BY uwi_10 HAVING count(lon) >= 2)
