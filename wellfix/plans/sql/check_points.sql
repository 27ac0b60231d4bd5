SELECT * EXCLUDE (lon, lat), @point(lon, lat) AS geom
FROM (SELECT * EXCLUDE (words), @decimal(words.x) AS lon, @decimal(words.y) AS lat
      FROM (SELECT *, regexp_extract(geom_wkt, '(?i)^\s*POINT\s*\(\s*([^\s)]+)\s+([^\s)]+)\s*\)\s*$', ['x', 'y'])
          AS words
            FROM field_checks))
