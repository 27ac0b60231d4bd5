CASE WHEN json_valid($1) AND regexp_matches($1, '^\s*\{') THEN $1::JSON END
