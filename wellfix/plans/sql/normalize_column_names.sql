SELECT header AS source_name, replace(header, ' ', '_') AS column_name,
       count(value) AS filled_rows, coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM csv_values
WHERE is_first
GROUP BY header
