CASE WHEN regexp_full_match($1, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
      AND NOT starts_with(trim($1, ' '), '0000')
     THEN TRY_CAST(trim($1, ' ') AS TIMESTAMP) END
