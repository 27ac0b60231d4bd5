SELECT file_name, first(f.file_id ORDER BY landed_at, f.file_id) AS file_id,
       (SELECT count(*) FROM bronze_sp_load r WHERE r.file_name = f.file_name) AS rows_loaded,
       (SELECT count(latitude + longitude) FROM bronze_sp_load r WHERE r.file_name = f.file_name) AS rows_with_point,
       count(*) - 1 AS deliveries_skipped
FROM sp_files f
GROUP BY file_name
