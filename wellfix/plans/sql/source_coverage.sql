SELECT listed_by, located_by, count(*) AS wells, sum(records)::BIGINT AS record_count
FROM (SELECT string_agg(DISTINCT vendor, '+' ORDER BY vendor) AS listed_by,
             coalesce(string_agg(DISTINCT vendor, '+' ORDER BY vendor) FILTER (geom IS NOT NULL), 'NONE') AS located_by,
             count(*) AS records
      FROM silver_records WHERE uwi_10 IS NOT NULL GROUP BY uwi_10)
GROUP BY ALL
