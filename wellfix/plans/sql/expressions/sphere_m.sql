-- The great-circle distance, which is within 0.6% of the geodesic. It only narrows down candidates.
2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians($1.lat - $2.lat) / 2), 2)
    + abs(cos(radians($1.lat)) * cos(radians($2.lat))) * pow(sin(radians($1.lon - $2.lon) / 2), 2))))
