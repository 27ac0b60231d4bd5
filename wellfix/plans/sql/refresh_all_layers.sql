WITH occ_headers AS (SELECT 0 AS record_id, * FROM bronze_occ_load),
     env_headers AS (SELECT 0 AS record_id, * FROM bronze_env_load),
     sp_headers AS (SELECT 0 AS record_id, * FROM bronze_sp_load)
FROM @reconcile_locations
