SELECT uwi_10, suspect,
       CASE suspect WHEN 'ENV' THEN least(eo, es) WHEN 'OCC' THEN least(eo, os)
           WHEN 'SP' THEN least(es, os) END AS offset_m,
       CASE suspect WHEN 'ENV' THEN occ.lon + sp.lon WHEN 'OCC' THEN env.lon + sp.lon WHEN 'SP' THEN env.lon + occ.lon
       END / 2 AS proposed_lon,
       CASE suspect WHEN 'ENV' THEN occ.lat + sp.lat WHEN 'OCC' THEN env.lat + sp.lat WHEN 'SP' THEN env.lat + occ.lat
       END / 2 AS proposed_lat
FROM (SELECT *, distance_env_occ AS eo, distance_env_sp AS es, distance_occ_sp AS os,
             CASE WHEN eo > 500 AND es > 500 AND os <= 100 THEN 'ENV'
                  WHEN eo > 500 AND os > 500 AND es <= 100 THEN 'OCC'
                  WHEN es > 500 AND os > 500 AND eo <= 100 THEN 'SP'
                  WHEN eo > 500 AND es > 500 AND os > 500 THEN 'ALL'
                  ELSE 'UNCLEAR' END AS suspect
      FROM triplet_details WHERE flagged)
