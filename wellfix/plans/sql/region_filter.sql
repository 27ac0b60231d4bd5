SELECT vendor, record_id, uwi_10, uwi_14
FROM silver_records
WHERE county = 'TARNOVALE'
  AND (vendor <> 'ENV' OR record_id IN (SELECT record_id FROM env_headers WHERE stateprovince = 'CQ'))
