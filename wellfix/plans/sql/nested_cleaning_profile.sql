WITH kept AS (
    FROM (SELECT doc_id, COLUMNS(* EXCLUDE (doc_id, last_act_date, water_depth)) IS NOT NULL FROM clean_nested_values)
    UNPIVOT (usable FOR column_name IN (COLUMNS(* EXCLUDE doc_id)))
), sent AS (
    FROM (SELECT doc_id, repo_id, COLUMNS(* EXCLUDE (doc_id, repo_id)) IS NOT NULL FROM flatten_nested)
    UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (doc_id, repo_id))))
)
SELECT repo_id, column_name, count(*) FILTER (NOT present) AS missing_values,
       count(*) FILTER (present AND NOT usable) AS removed_values, count(*) FILTER (usable) AS usable_values
FROM kept JOIN sent USING (doc_id, column_name)
GROUP BY ALL
