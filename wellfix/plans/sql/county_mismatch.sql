WITH placed AS (
    SELECT DISTINCT vendor, record_id, uwi_10, @tidy(county) AS stated_county, geom.lon AS x, geom.lat AS y
    FROM silver_records WHERE @in_range(geom) AND stated_county IS NOT NULL
), edges AS (
    SELECT county_code, county_name, unnest(boundary[:-2]) AS p, unnest(boundary[2:]) AS q FROM counties
), holding AS (
    SELECT vendor, record_id, county_code, county_name
    FROM placed JOIN edges ON y BETWEEN least(p.lat, q.lat) AND greatest(p.lat, q.lat)
    GROUP BY ALL
    HAVING count(*) FILTER ((p.lat > y) <> (q.lat > y)
        AND x > p.lon + (y - p.lat) * (q.lon - p.lon) / (q.lat - p.lat)) % 2 = 1
        OR bool_or((q.lon - p.lon) * (y - p.lat) = (q.lat - p.lat) * (x - p.lon)
                   AND x BETWEEN least(p.lon, q.lon) AND greatest(p.lon, q.lon))
), located AS (
    SELECT vendor, record_id, arg_min(county_name, county_code) AS located_county FROM holding GROUP BY ALL
)
SELECT vendor, record_id, uwi_10, stated_county, located_county, county_name AS id_county
FROM placed LEFT JOIN located USING (vendor, record_id) LEFT JOIN counties ON county_code = left(uwi_10, 3)
WHERE located_county IS DISTINCT FROM stated_county
