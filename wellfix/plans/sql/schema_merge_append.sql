SELECT header AS column_name, row_number() OVER (ORDER BY min((landed_at, file_id, v.ordinal)))::INT AS ordinal,
       first(file_name ORDER BY landed_at, file_id) AS first_file_name,
       count(value) AS filled_rows, (SELECT count(*) FROM bronze_sp_load) - count(value) AS null_rows
FROM csv_values v
WHERE is_first
GROUP BY header
