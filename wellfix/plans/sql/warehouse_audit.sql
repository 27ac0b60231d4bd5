WITH records AS (
    WITH occ_headers AS (SELECT 0 AS record_id, * FROM bronze_occ_load),
         env_headers AS (SELECT 0 AS record_id, * FROM bronze_env_load),
         sp_headers AS (SELECT 0 AS record_id, * FROM bronze_sp_load)
    FROM @union_sources
)
SELECT 'bronze' AS layer, table_name, row_count, NULL::BIGINT AS wells, NULL::BIGINT AS expected_rows,
       NULL::BOOLEAN AS balanced
FROM bronze_layer_rebuild
UNION ALL
SELECT 'silver', table_name, row_count, count(DISTINCT uwi_10), row_count, true
FROM bronze_layer_rebuild LEFT JOIN records USING (vendor) GROUP BY table_name, row_count
UNION ALL
SELECT 'gold', 'well_header', count(*), count(DISTINCT uwi_10), count(*), true FROM records
UNION ALL
SELECT 'gold', 'well_surface_locations', count(*), count(DISTINCT uwi_10), count(*), true FROM refresh_all_layers
