WITH occ_headers AS (FROM occ_headers_later), env_headers AS (FROM env_headers_later),
     sp_headers AS (FROM sp_headers_later)
FROM @parquet_wkt_export
