WITH RECURSIVE links AS (
    SELECT unnest([left(api, 10), regulatory_api]) AS here, unnest([regulatory_api, left(api, 10)]) AS there
    FROM sp_headers
    WHERE regexp_full_match(api, '[0-9]{14}') AND @proper(regulatory_api)
      AND left(api, 10) NOT IN (regulatory_api, '0000000000')
), reached AS (
    FROM links UNION SELECT r.here, l.there FROM reached r JOIN links l ON l.here = r.there
)
SELECT here AS uwi_10, min(there) AS group_id, count(*) AS group_size FROM reached GROUP BY here
