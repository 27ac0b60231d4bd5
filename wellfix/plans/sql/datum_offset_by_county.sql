SELECT county_name, vendor, count(*) AS pairs, median(dlon) AS median_dlon, median(dlat) AS median_dlat,
       count(*) FILTER (dlon > 0 AND dlat > 0) AS north_east_pairs
FROM (SELECT county_name, v.vendor,
             v.surface_longitude - s.surface_longitude AS dlon, v.surface_latitude - s.surface_latitude AS dlat
      FROM chosen_records v
      JOIN chosen_records s ON s.uwi_10 = v.uwi_10 AND s.vendor = 'SP' AND v.vendor <> 'SP'
      JOIN counties ON county_code = left(v.uwi_10, 3))
GROUP BY ALL
