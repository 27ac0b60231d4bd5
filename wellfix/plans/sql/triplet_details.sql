SELECT w.*,
       (SELECT min(wellname) FROM env_headers WHERE api_uwi_unformatted = w.uwi_10) AS well_name,
       @tidy(o.county) AS county, @tidy(o.operator) AS operator,
       greatest(distance_env_occ, distance_env_sp, distance_occ_sp) AS spread_m,
       coalesce(spread_m > 500, false) AS flagged
FROM compared_wells w JOIN chosen_records o ON o.uwi_10 = w.uwi_10 AND o.vendor = 'OCC'
WHERE env IS NOT NULL AND sp IS NOT NULL
