SELECT uwi_10, geom AS gps, checked_at
FROM check_points
WHERE check_method = 'GPS' AND uwi_10 IS NOT NULL AND @in_range(geom)
QUALIFY row_number() OVER (PARTITION BY uwi_10 ORDER BY checked_at DESC, check_id DESC) = 1
