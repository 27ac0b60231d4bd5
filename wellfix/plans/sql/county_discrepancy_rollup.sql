SELECT ['county', 'state', NULL, 'total'][grouping(state_code, county_name) + 1] AS grain, state_code, county_name,
       count(*) AS triplets, count(*) FILTER (disputed) AS flagged, avg(disputed::INT) AS flagged_share,
       quantile_cont(spread_m, 0.5) AS median_m, quantile_cont(spread_m, 0.95) AS p95_m
FROM (SELECT coalesce(state_code, 'UNKNOWN') AS state_code, coalesce(county_name, 'UNKNOWN') AS county_name,
             spread_m, flagged AS disputed
      FROM triplet_wells LEFT JOIN counties ON county_code = left(uwi_10, 3))
GROUP BY ROLLUP (state_code, county_name)
