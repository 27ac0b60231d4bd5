SELECT repo_id, uwi, doc_id,
       CASE WHEN exported_at < '2024-10-01' THEN 'untouched' WHEN first_exported_at < '2024-10-01' THEN 'updated'
            ELSE 'inserted' END AS action,
       operator, surface_lat, surface_lon, cumoil, app_row_changed
FROM current_documents
