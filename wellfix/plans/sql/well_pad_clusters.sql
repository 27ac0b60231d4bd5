WITH RECURSIVE steps AS MATERIALIZED (
    SELECT a.uwi_10 AS here, b.uwi_10 AS there FROM nearby_pairs WHERE a.vendor = 'OCC'
), reached AS (
    FROM steps UNION SELECT r.here, s.there FROM reached r JOIN steps s ON s.here = r.there
)
SELECT here AS uwi_10, min(there) AS pad_id, count(*) AS pad_size FROM reached GROUP BY here
