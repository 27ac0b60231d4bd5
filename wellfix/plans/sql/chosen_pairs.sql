SELECT a.uwi_10, a.vendor AS vendor_a, b.vendor AS vendor_b, a.geom AS p, b.geom AS q,
       @geodesic_m(a.geom, b.geom) AS distance_m
FROM chosen_records a JOIN chosen_records b ON a.uwi_10 IS NOT DISTINCT FROM b.uwi_10 AND a.vendor < b.vendor
