CASE WHEN isfinite($1) AND isfinite($2) THEN {lon: $1, lat: $2} END
