FROM silver_records
WHERE geom IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor, uwi_10 ORDER BY uwi_14 NULLS LAST, geom.lon, geom.lat, record_id) = 1
