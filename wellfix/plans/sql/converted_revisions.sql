SELECT *,
       CASE WHEN status = 'ok' THEN if(srid = 4326, @point(longitude, latitude), @from_nad27(longitude, latitude))
       END AS converted,
       CASE WHEN NOT is_deleted THEN converted END AS geom
FROM (SELECT DISTINCT *,
             CASE WHEN @point(longitude, latitude) IS NULL THEN 'no_point'
                  WHEN srid IS NULL OR srid NOT IN (4326, 4267) THEN 'unknown_srid'
                  WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                  ELSE 'ok' END AS status
      FROM header_revisions)
