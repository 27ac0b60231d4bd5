SELECT pull_id, nullif(a ->> 'api', '') AS api, @decimal(lat) AS sh_lat, @decimal(lon) AS sh_lon,
       nullif(a ->> 'county', '') AS county, nullif(a ->> 'operator', '') AS operator,
       nullif(a ->> 'well_name', '') AS well_name, nullif(a ->> 'well_num', '') AS well_num,
       nullif(a ->> 'wellstatus', '') AS wellstatus
FROM (SELECT pull_id, feature -> 'attributes' AS a, a ->> 'sh_lat' AS lat, a ->> 'sh_lon' AS lon
      FROM (SELECT pull_id, unnest(json_extract(response, '$.features[*]')) AS feature
            FROM pages_followed WHERE pull_id IN (SELECT pull_id FROM page_pull_audit WHERE status = 'complete')))
