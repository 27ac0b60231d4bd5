SELECT 'well_header_occ' AS table_name, count(*) AS row_count FROM occ_headers
UNION ALL SELECT 'well_header_env', count(*) FROM env_headers
UNION ALL SELECT 'well_header_sp', count(*) FROM sp_headers
