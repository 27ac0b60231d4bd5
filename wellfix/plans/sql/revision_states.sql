-- Each vendor's point, and the largest distance between them, after each revision of a well.
SELECT *, greatest(distance_env_occ, distance_env_sp, distance_occ_sp) AS spread_m, (spread_m > 500) IS TRUE AS disputed
FROM (SELECT *, @geodesic_m(env, occ) AS distance_env_occ, @geodesic_m(env, sp) AS distance_env_sp,
             @geodesic_m(occ, sp) AS distance_occ_sp
      FROM (SELECT uwi_10, revision_id, revised_at, vendor, row_number() OVER so_far AS step,
                   (last_value(CASE WHEN vendor = 'ENV' THEN [geom] END IGNORE NULLS) OVER so_far)[1] AS env,
                   (last_value(CASE WHEN vendor = 'OCC' THEN [geom] END IGNORE NULLS) OVER so_far)[1] AS occ,
                   (last_value(CASE WHEN vendor = 'SP' THEN [geom] END IGNORE NULLS) OVER so_far)[1] AS sp
            FROM compared_revisions
            WINDOW so_far AS (PARTITION BY uwi_10 ORDER BY revised_at, revision_id)))
