WITH RECURSIVE latest AS (
    SELECT *, @json_object(body) AS response, coalesce(json_array_length(response, '$.features'), 0)::BIGINT AS records,
           CASE WHEN page_size < 1 OR response IS NULL OR (response ->> 'error') IS NOT NULL THEN 'error'
                WHEN records < page_size THEN 'complete' END AS ending
    FROM (FROM occ_pages
          QUALIFY row_number() OVER (PARTITION BY pull_id, result_offset ORDER BY fetched_at DESC, page_id DESC) = 1)
), walk AS (
    FROM latest WHERE result_offset = 0
    UNION ALL
    SELECT p.* FROM walk w JOIN latest p ON p.pull_id = w.pull_id
               AND p.result_offset = w.result_offset::BIGINT + w.page_size
    WHERE w.ending IS NULL
)
FROM walk
