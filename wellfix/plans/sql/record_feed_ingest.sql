SELECT line_id, nullif(r ->> 'API_UWI_Unformatted', '') AS api_uwi_unformatted,
       @decimal(lat) AS latitude, @decimal(lon) AS longitude,
       nullif(r ->> 'StateProvince', '') AS stateprovince, nullif(r ->> 'County', '') AS county,
       nullif(r ->> 'ENVOperator', '') AS envoperator, nullif(r ->> 'WellName', '') AS wellname,
       nullif(r ->> 'WellNumber', '') AS wellnumber, nullif(r ->> 'ENVWellStatus', '') AS envwellstatus
FROM (SELECT line_id, @json_object(json_text) AS r, r ->> 'Latitude' AS lat, r ->> 'Longitude' AS lon FROM env_records)
WHERE r IS NOT NULL
