WITH occ_headers AS (FROM occ_headers WHERE county = 'TARNOVALE'),
     env_headers AS (FROM env_headers WHERE county = 'TARNOVALE' AND stateprovince = 'CQ'),
     sp_headers AS (FROM sp_headers WHERE county_name = 'TARNOVALE')
FROM @reconcile_locations
