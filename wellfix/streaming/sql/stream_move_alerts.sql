WITH located AS (
    SELECT *, row_number() OVER (PARTITION BY vendor, uwi_10 ORDER BY revised_at, revision_id) AS version
    FROM converted_revisions WHERE uwi_10 IS NOT NULL AND geom IS NOT NULL
), held AS (
    FROM located QUALIFY version = max(version) OVER (PARTITION BY vendor, uwi_10 ORDER BY received_at, revision_id)
)
SELECT revision_id, vendor, uwi_10, revised_at, previous_revision_id, @geodesic_m(previous, geom) AS moved_m
FROM (SELECT *, lag(revision_id) OVER in_order AS previous_revision_id, lag(geom) OVER in_order AS previous
      FROM held WINDOW in_order AS (PARTITION BY vendor, uwi_10 ORDER BY version))
WHERE moved_m > 500
