SELECT r.* EXCLUDE (vendor, text), vendor,
       regexp_extract(text, ' (.*)\)', 1)::DOUBLE AS lat, regexp_extract(text, '\((.*) ', 1)::DOUBLE AS lon
FROM (SELECT *, unnest(['ENV', 'OCC', 'SP']) AS vendor, unnest([geom_env, geom_occ, geom_sp]) AS text
      FROM parquet_wkt_export) r
WHERE text IS NOT NULL
