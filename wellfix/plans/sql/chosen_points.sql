SELECT uwi_10,
       any_value(geom) FILTER (vendor = 'ENV') AS env,
       any_value(geom) FILTER (vendor = 'OCC') AS occ,
       any_value(geom) FILTER (vendor = 'SP') AS sp
FROM chosen_records
GROUP BY uwi_10
