FROM parquet_snapshot_scan
WHERE greatest(distance_env_occ, distance_env_sp, distance_occ_sp) > 100 AND starts_with(uwi_10, '042')
