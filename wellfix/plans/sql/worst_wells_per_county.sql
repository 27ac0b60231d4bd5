SELECT uwi_10, county, row_number() OVER (PARTITION BY county ORDER BY spread_m DESC, uwi_10)::INT AS county_rank,
       well_name, spread_m
FROM triplet_wells
WHERE spread_m IS NOT NULL
QUALIFY county_rank <= 10
