SELECT threshold_m, count(uwi_10) AS triplets,
       count(*) FILTER (distance_env_occ > threshold_m) AS over_env_occ,
       count(*) FILTER (distance_env_sp > threshold_m) AS over_env_sp,
       count(*) FILTER (distance_occ_sp > threshold_m) AS over_occ_sp,
       count(*) FILTER (spread_m > threshold_m) AS over_any,
       count(*) FILTER (distance_env_occ > threshold_m AND distance_env_sp > threshold_m
                        AND distance_occ_sp > threshold_m) AS over_all,
       over_any / nullif(triplets, 0) AS share_any
FROM (SELECT unnest([0, 10, 25, 50, 100, 250, 500, 1000, 5000]) AS threshold_m) LEFT JOIN triplet_details ON true
GROUP BY threshold_m
