-- One vendor's wells, a well with itself included, that are at most 30 metres apart.
WITH candidates AS MATERIALIZED (
    SELECT a, b
    FROM usable_wells a JOIN usable_wells b ON b.geom.lat BETWEEN a.geom.lat - 0.0003 AND a.geom.lat + 0.0003
    WHERE if(a.vendor = b.vendor, @sphere_m(a.geom, b.geom) <= 31, false)
)
SELECT *, @geodesic_m(a.geom, b.geom) AS distance_m FROM candidates WHERE distance_m <= 30
