SELECT check_id, vendor, revision_id, is_deleted, @geodesic_m(checked, geom) AS error_m
FROM (SELECT check_id, c.vendor, revision_id, is_deleted, c.geom AS checked, r.geom
      FROM (SELECT *, unnest(['ENV', 'OCC', 'SP']) AS vendor FROM check_points WHERE uwi_10 IS NOT NULL
          AND geom IS NOT NULL) c
      LEFT JOIN converted_revisions r
             ON r.vendor = c.vendor AND r.uwi_10 = c.uwi_10 AND revised_at <= checked_at AND received_at <= checked_at
      QUALIFY row_number() OVER (PARTITION BY check_id, c.vendor ORDER BY revised_at DESC, revision_id DESC) = 1)
