SELECT uwi_10, count(DISTINCT repo_id) AS repos, count(*) AS copies, count(DISTINCT @tidy(operator)) AS operators,
       max(widest) AS max_distance_m,
       first(doc_id ORDER BY app_row_changed DESC NULLS LAST, doc_id DESC) AS freshest_doc_id
FROM current_documents
LEFT JOIN (SELECT uwi_10, max(@geodesic_m(a.geom, b.geom)) AS widest
           FROM current_documents a JOIN current_documents b USING (uwi_10)
           WHERE a.doc_id < b.doc_id GROUP BY uwi_10) USING (uwi_10)
WHERE uwi_10 IS NOT NULL
GROUP BY uwi_10
HAVING repos >= 2
