SELECT check_id, uwi_10, geom.lon AS lon, geom.lat AS lat FROM check_points WHERE geom IS NOT NULL
