WITH well_docs AS (FROM exported_documents)
SELECT sha256(to_json(['well', repo_id, uwi])::VARCHAR) AS id,
       * EXCLUDE (doc_id, exported_at, first_exported_at, uwi_10, geom)
FROM @current_documents
