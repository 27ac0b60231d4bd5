WITH unidentified AS (
    SELECT DISTINCT vendor, record_id, geom, well_number FROM silver_records WHERE vendor <> 'OCC'
               AND NOT @proper(uwi_10)
), near AS MATERIALIZED (
    SELECT r.vendor, r.record_id, w.uwi_10, (r.well_number = w.well_number) IS TRUE AS same_number,
           @geodesic_m(r.geom, w.geom) AS metres
    FROM unidentified r JOIN usable_wells w ON @sphere_m(r.geom, w.geom) <= 210
    WHERE @usable(r.geom) AND w.vendor = 'OCC' AND @proper(w.uwi_10)
)
SELECT vendor, record_id, count(uwi_10) AS candidates,
       first(uwi_10 ORDER BY same_number DESC, metres, uwi_10) AS matched_uwi_10,
       first(metres ORDER BY same_number DESC, metres, uwi_10) AS distance_m
FROM unidentified LEFT JOIN (FROM near WHERE metres <= 200) USING (vendor, record_id)
GROUP BY vendor, record_id
