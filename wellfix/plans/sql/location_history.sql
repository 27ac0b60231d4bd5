WITH marked AS (
    SELECT *, lead(revised_at) OVER in_order AS next_at,
           is_deleted OR lag(is_deleted, 1, true) OVER in_order
               OR lag(latitude) OVER in_order IS DISTINCT FROM latitude
               OR lag(longitude) OVER in_order IS DISTINCT FROM longitude
               OR lag(srid) OVER in_order IS DISTINCT FROM srid AS starts
    FROM converted_revisions
    WHERE uwi_10 IS NOT NULL
    WINDOW in_order AS (PARTITION BY vendor, uwi_10 ORDER BY revised_at, revision_id)
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY vendor, uwi_10 ORDER BY revised_at, revision_id) AS run FROM marked
)
SELECT first(r.revision_id ORDER BY revised_at, r.revision_id) AS revision_id, vendor, uwi_10,
       min(geom.lon) AS lon, min(geom.lat) AS lat, min(revised_at) AS valid_from,
       last(next_at ORDER BY revised_at, r.revision_id) AS valid_to, count(*) AS revisions
FROM runs r
WHERE NOT is_deleted
GROUP BY vendor, uwi_10, run
