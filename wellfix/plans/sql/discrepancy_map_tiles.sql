SELECT zoom,
       floor(pow(2, zoom) * (occ.lon + 180) / 360)::INT AS tile_x,
       floor(pow(2, zoom) * (1 - asinh(tan(radians(occ.lat))) / pi()) / 2)::INT AS tile_y,
       count(*) AS triplets, count(*) FILTER (w.flagged) AS flagged, max(spread_m) AS max_spread_m
FROM (SELECT *, unnest([4, 7, 10]) AS zoom FROM triplet_details) w
WHERE occ.lat BETWEEN -85 AND 85 AND occ.lon >= -180 AND occ.lon < 180
GROUP BY ALL
