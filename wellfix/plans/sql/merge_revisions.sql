SELECT vendor, uwi_10, revision_id, geom.lon AS lon, geom.lat AS lat, well_name, well_status
FROM (SELECT vendor, uwi_10, geom, well_name, well_status FROM chosen_records
      UNION ALL BY NAME
      FROM converted_revisions)
WHERE uwi_10 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor, uwi_10 ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
    AND is_deleted IS NOT TRUE
