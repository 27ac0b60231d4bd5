SELECT revision_id,
       CASE WHEN uwi_10 IS NULL THEN 'no_key' WHEN NOT is_deleted AND status = 'unknown_srid' THEN status
           ELSE 'silver' END AS route,
       vendor, uwi_10, is_deleted, revised_at, geom.lon AS lon, geom.lat AS lat
FROM converted_revisions
