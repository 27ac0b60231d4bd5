WITH early_pages AS (FROM occ_pages WHERE fetched_at < '2024-10-01'),
     early_lines AS (FROM env_records WHERE fetched_at < '2024-10-01'),
     early_files AS (FROM sp_files WHERE landed_at < '2024-10-01'),
     early_pulls AS (WITH occ_pages AS (FROM early_pages) FROM @page_pull_audit),
     early_occ AS (WITH occ_pages AS (FROM early_pages) FROM @bronze_occ_load),
     early_env AS (WITH env_records AS (FROM early_lines) FROM @bronze_env_load),
     early_sp AS (WITH sp_files AS (FROM early_files) FROM @bronze_sp_load),
     occ_headers AS (
        SELECT 0 AS record_id, * FROM bronze_occ_load
        WHERE pull_id IN (SELECT pull_id FROM page_pull_audit WHERE county = 'TARNOVALE')
        UNION ALL
        SELECT 0, * FROM early_occ
        WHERE pull_id NOT IN (SELECT pull_id FROM early_pulls WHERE @tidy(county) = 'TARNOVALE')
           OR NOT EXISTS (FROM page_pull_audit p WHERE p.county = 'TARNOVALE' AND record_count > 0)
     ), env_headers AS (
        SELECT 0 AS record_id, * FROM bronze_env_load WHERE county = 'TARNOVALE' AND stateprovince = 'CQ'
        UNION ALL
        SELECT 0, * FROM early_env WHERE @tidy(county) IS DISTINCT FROM 'TARNOVALE'
     ), sp_headers AS (
        SELECT 0 AS record_id, * FROM bronze_sp_load WHERE county_name = 'TARNOVALE'
        UNION ALL
        SELECT 0, * FROM early_sp WHERE @tidy(county_name) IS DISTINCT FROM 'TARNOVALE'
     )
FROM @reconcile_locations
