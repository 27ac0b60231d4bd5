WITH objects AS (
    SELECT 'OCC' AS vendor, unnest(json_extract(response, '$.features[*].attributes')) AS members
    FROM pages_followed WHERE pull_id IN (SELECT pull_id FROM page_pull_audit WHERE status = 'complete')
    UNION ALL
    SELECT 'ENV', @json_object(json_text) FROM env_records
), delivered AS (
    SELECT vendor, column_name, nullif(members ->> column_name, '') AS value
    FROM (SELECT *, unnest(json_keys(members)) AS column_name FROM objects)
    UNION ALL
    SELECT 'SP', header, value FROM csv_values WHERE is_first
), typed AS (
    SELECT vendor, column_name,
           CASE WHEN count(value) = 0 OR column_name IN
                     ('api', 'well_num', 'API_UWI_Unformatted', 'WellNumber', 'API', 'Regulatory API', 'Well Num')
                THEN 'string'
                WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{1,18}')) THEN 'bigint'
                WHEN count(@decimal(value)) = count(value) THEN 'double'
                WHEN count(@iso_time(value)) = count(value) AND max(length(value)) = 10 THEN 'date'
                ELSE 'string' END AS data_type,
           count(value) AS filled_rows, min(TRY_CAST(value AS DOUBLE)) AS low, max(TRY_CAST(value AS DOUBLE)) AS high,
           min(TRY_CAST(value AS DATE)) AS earliest, max(TRY_CAST(value AS DATE)) AS latest
    FROM delivered GROUP BY vendor, column_name
)
SELECT vendor, column_name, data_type, filled_rows,
       if(data_type IN ('bigint', 'double'), low, NULL) AS min_number,
       if(data_type IN ('bigint', 'double'), high, NULL) AS max_number,
       if(data_type = 'date', earliest, NULL) AS min_date, if(data_type = 'date', latest, NULL) AS max_date
FROM typed
