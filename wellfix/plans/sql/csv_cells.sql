-- Every field of every delivered file. Record 1 is the header.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                                             '(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS found
          FROM sp_files)
), fields AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (suffix(token, chr(10)))
               OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) AS record,
       row_number() OVER (PARTITION BY file_id, line ORDER BY place)::INT AS ordinal,
       if(prefix(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS text
FROM (FROM fields QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1)
