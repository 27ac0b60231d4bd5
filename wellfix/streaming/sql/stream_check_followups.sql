SELECT check_id, revision_id, vendor, @geodesic_m(c.geom, r.geom) AS gap_m
FROM check_points c
LEFT JOIN converted_revisions r ON r.uwi_10 = c.uwi_10 AND revised_at > checked_at
    AND revised_at <= checked_at + INTERVAL 30 DAYS
