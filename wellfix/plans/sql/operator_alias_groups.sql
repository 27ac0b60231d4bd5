WITH RECURSIVE given AS MATERIALIZED (
    SELECT DISTINCT uwi_10, @tidy(operator) AS name FROM chosen_records WHERE uwi_10 IS NOT NULL AND name IS NOT NULL
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY name) AS wells FROM given
), links AS MATERIALIZED (
    SELECT a.name AS here, b.name AS there, b.wells
    FROM sized a JOIN sized b USING (uwi_10)
    GROUP BY a.name, b.name, a.wells, b.wells
    HAVING a.name = b.name OR count(*) >= greatest(3, least(a.wells, b.wells) / 2)
), reached AS (
    FROM links UNION SELECT r.here, l.there, l.wells FROM reached r JOIN links l ON l.here = r.there
)
SELECT here AS operator, max(r.wells) FILTER (there = here) AS wells,
       first(there ORDER BY r.wells DESC, there) AS canonical_name, count(*) AS group_size
FROM reached r
GROUP BY here
