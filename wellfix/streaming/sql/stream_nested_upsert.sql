WITH well_docs AS (FROM exported_documents)
SELECT c.repo_id, c.uwi, doc_id AS line_id, app_row_changed, operator, surface_lat, surface_lon, cumoil
FROM @cleaned_documents c JOIN well_docs USING (doc_id)
WHERE c.repo_id IS NOT NULL AND c.uwi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.repo_id, c.uwi ORDER BY app_row_changed DESC NULLS LAST, exported_at DESC, doc_id DESC) = 1
