SELECT coalesce(avg(lat), 36.0) AS center_lat, coalesce(avg(lon), -97.7) AS center_lon FROM discrepancy_map_points
