CASE WHEN isfinite($1) AND abs($1) < 1e30 THEN $1 END
