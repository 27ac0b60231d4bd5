-- One row per header field and record of every delivery; a header-only file has null records.
SELECT f.file_id, file_name, landed_at, is_first, h.ordinal, h.text AS header, r.record, nullif(v.text, '') AS value
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) = 1 AS is_first FROM sp_files) f
JOIN csv_cells h ON h.file_id = f.file_id AND h.record = 1
LEFT JOIN csv_cells r ON r.file_id = f.file_id AND r.record > 1 AND r.ordinal = 1
LEFT JOIN csv_cells v ON v.file_id = f.file_id AND v.record = r.record AND v.ordinal = h.ordinal
