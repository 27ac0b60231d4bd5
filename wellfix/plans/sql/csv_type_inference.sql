SELECT file_id, ordinal, header AS column_name,
       CASE WHEN header IN ('API', 'Regulatory API', 'Well Num') OR count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN count(@decimal(value)) = count(value) THEN 'double'
            WHEN count(@iso_time(value)) = count(value) AND max(length(value)) = 10 THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled_values
FROM csv_values
GROUP BY file_id, ordinal, header
