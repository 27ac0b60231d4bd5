FROM parquet_wkt_export
WHERE uwi_10 IS NOT NULL
QUALIFY bool_and(geom_env IS NOT NULL AND geom_occ IS NOT NULL AND geom_sp IS NOT NULL) OVER (PARTITION BY uwi_10)
