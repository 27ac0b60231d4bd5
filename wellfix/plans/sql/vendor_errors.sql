SELECT vendor, uwi_10, checked_at, @geodesic_m(geom, gps) AS error_m
FROM chosen_records LEFT JOIN gps_points USING (uwi_10)
WHERE uwi_10 IS NOT NULL AND @in_range(geom)
