SELECT vendor, uwi_10, count(*) AS row_count, count(DISTINCT r.record_id) AS record_count,
       count(DISTINCT r.geom) AS point_count, count(DISTINCT r.well_name) AS name_count,
       max(@geodesic_m(c.geom, r.geom)) AS max_offset_m
FROM silver_records r LEFT JOIN chosen_records c USING (vendor, uwi_10)
WHERE uwi_10 IS NOT NULL
GROUP BY vendor, uwi_10
HAVING record_count >= 2
