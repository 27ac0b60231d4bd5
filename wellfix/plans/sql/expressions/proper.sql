coalesce(regexp_full_match($1, '[0-9]{10}') AND $1 <> '0000000000', false)
