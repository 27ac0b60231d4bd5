FROM reconcile_locations
WHERE uwi_10 IS NOT NULL
QUALIFY bool_and(env_lon IS NOT NULL AND occ_lon IS NOT NULL AND sp_lon IS NOT NULL) OVER (PARTITION BY uwi_10)
