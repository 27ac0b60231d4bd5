upper(nullif(trim($1, ' '), ''))
