SELECT a.vendor, a.uwi_10 AS uwi_a, b.uwi_10 AS uwi_b, distance_m,
       coalesce(@tidy(a.well_name) = @tidy(b.well_name), false) AS same_name
FROM nearby_pairs
WHERE a.uwi_10 < b.uwi_10 AND distance_m <= 10
