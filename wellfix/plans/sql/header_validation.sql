SELECT DISTINCT vendor, record_id, rule_name, uwi_10
FROM (SELECT *, unnest([
          CASE WHEN coalesce(uwi_10, '') = '' THEN 'id_missing' END,
          CASE WHEN uwi_10 <> '' AND NOT regexp_full_match(uwi_10, '[0-9]{10}') THEN 'id_malformed' END,
          CASE WHEN uwi_10 = '0000000000' THEN 'id_placeholder' END,
          CASE WHEN copies > 1 THEN 'delivered_twice' END,
          CASE WHEN reported IS NULL THEN 'point_missing'
               WHEN NOT @in_range(reported) THEN 'point_out_of_range'
               WHEN reported.lon = 0 AND reported.lat = 0 THEN 'point_zero'
               WHEN reported.lon > 0 THEN 'longitude_sign' END]) AS rule_name
      FROM (SELECT *, @point(surface_longitude, surface_latitude) AS reported,
                   count(*) OVER (PARTITION BY vendor, record_id) AS copies
            FROM silver_records))
WHERE rule_name IS NOT NULL
