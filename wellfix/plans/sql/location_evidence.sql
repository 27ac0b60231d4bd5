-- The points whose geometric median is a well's consensus location.
SELECT uwi_10, geom.lon AS lon, geom.lat AS lat
FROM (SELECT uwi_10, geom FROM chosen_records UNION ALL SELECT uwi_10, geom FROM check_points)
JOIN (SELECT uwi_10, @point(lon, lat) AS golden FROM golden_well_record) USING (uwi_10)
WHERE @geodesic_m(geom, golden) <= 10000
