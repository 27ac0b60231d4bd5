abs($1.lat) <= 0.01 AND abs($1.lon) <= 0.01
