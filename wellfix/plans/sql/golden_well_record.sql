WITH ranked AS (
    SELECT *, list_position(['OCC', 'ENV', 'SP'], vendor) AS precedence FROM chosen_records
), totals AS (
    SELECT uwi_10, a.vendor, a.precedence, a.geom, count(*) AS points, sum(@geodesic_m(a.geom, b.geom)) AS total
    FROM ranked a JOIN ranked b USING (uwi_10)
    WHERE @in_range(a.geom) AND @in_range(b.geom)
    GROUP BY ALL
), best AS (
    FROM (FROM totals QUALIFY total <= min(total) OVER (PARTITION BY uwi_10) + 0.001)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY uwi_10)
), texts AS (
    SELECT uwi_10, arg_min(@tidy(county), precedence) AS county, arg_min(@tidy(operator), precedence) AS operator,
           arg_min(@tidy(well_name), precedence) AS well_name, arg_min(@tidy(well_number), precedence) AS well_number
    FROM ranked GROUP BY uwi_10
)
SELECT uwi_10, vendor AS location_vendor, geom.lon AS lon, geom.lat AS lat, points::INT AS point_count,
       county, operator, well_name, well_number
FROM best JOIN texts USING (uwi_10)
