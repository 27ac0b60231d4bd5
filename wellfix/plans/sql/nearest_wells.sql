WITH candidates AS MATERIALIZED (
    SELECT check_id, c.uwi_10 AS named, w.uwi_10, c.geom AS p, w.geom AS q, @sphere_m(c.geom, w.geom) AS roughly
    FROM check_points c JOIN chosen_records w ON w.vendor = 'OCC' AND w.uwi_10 IS NOT NULL
    WHERE @in_range(c.geom) AND @in_range(w.geom)
), third AS (
    SELECT check_id, list_max(min(roughly, 3)) AS third_m FROM candidates GROUP BY check_id
)
SELECT check_id, row_number() OVER (PARTITION BY check_id ORDER BY distance_m, uwi_10)::INT AS neighbor_rank,
       uwi_10, distance_m, (uwi_10 = named) IS TRUE AS is_named
FROM (SELECT *, @geodesic_m(p, q) AS distance_m FROM candidates JOIN third USING (check_id)
      WHERE roughly <= 1.02 * third_m)
QUALIFY neighbor_rank <= 3
