WITH RECURSIVE disputed AS MATERIALIZED (
    SELECT uwi_10, occ FROM triplet_details WHERE flagged AND @usable(occ)
), neighbors AS MATERIALIZED (
    SELECT a.uwi_10 AS here, b.uwi_10 AS there
    FROM disputed a JOIN disputed b ON b.occ.lat BETWEEN a.occ.lat - 0.02 AND a.occ.lat + 0.02
    WHERE a.uwi_10 <> b.uwi_10 AND @geodesic_m(a.occ, b.occ) <= 2000
), cores AS (
    SELECT here FROM neighbors GROUP BY here HAVING count(*) >= 3
), reached AS (
    SELECT here, here AS there FROM cores
    UNION
    SELECT r.here, n.there FROM reached r JOIN neighbors n ON n.here = r.there JOIN cores c ON c.here = n.there
), named AS (
    SELECT here AS core, min(there) AS id FROM reached GROUP BY here
), beside AS (
    SELECT here, min(id) AS id FROM neighbors JOIN named ON core = there GROUP BY here
)
SELECT uwi_10, CASE WHEN named.id IS NOT NULL THEN 'core' WHEN beside.id IS NOT NULL THEN 'border'
           ELSE 'noise' END AS member_kind,
       coalesce(named.id, beside.id) AS hotspot_id
FROM disputed LEFT JOIN named ON core = uwi_10 LEFT JOIN beside ON here = uwi_10
