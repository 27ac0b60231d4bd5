SELECT 'well_header_occ' AS table_name, 'OCC' AS vendor, count(*) AS row_count FROM bronze_occ_load
UNION ALL SELECT 'well_header_env', 'ENV', count(*) FROM bronze_env_load
UNION ALL SELECT 'well_header_sp', 'SP', count(*) FROM bronze_sp_load
