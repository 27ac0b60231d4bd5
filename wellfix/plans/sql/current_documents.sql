SELECT c.*, exported_at, min(exported_at) OVER (PARTITION BY c.repo_id, c.uwi) AS first_exported_at,
       nullif(regexp_extract(regexp_replace(c.uwi, '[^0-9]', '', 'g'), '^.{10}'), '') AS uwi_10,
       @point(surface_lon, surface_lat) AS geom
FROM cleaned_documents c JOIN well_docs USING (doc_id)
WHERE c.repo_id IS NOT NULL AND c.uwi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.repo_id, c.uwi ORDER BY exported_at DESC, doc_id DESC) = 1
