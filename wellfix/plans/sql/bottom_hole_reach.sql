SELECT *, reach_m > td_m AS impossible
FROM (SELECT repo_id, uwi, @geodesic_m(geom, bottom) AS reach_m, td * 0.3048 AS td_m
      FROM (SELECT *, @point(bottom_lon, bottom_lat) AS bottom FROM current_documents)
      WHERE @in_range(geom) AND @in_range(bottom))
