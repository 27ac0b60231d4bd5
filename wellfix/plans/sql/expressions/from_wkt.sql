CASE WHEN $1 IS NOT NULL
     THEN {lon: split_part($1[7:-2], ' ', 1)::DOUBLE, lat: split_part($1[7:-2], ' ', 2)::DOUBLE} END
