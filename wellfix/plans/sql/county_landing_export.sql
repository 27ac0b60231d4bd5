SELECT coalesce(nullif(lower(trim(county, ' ')), ''), 'unknown') || '_well_header_' || lower(vendor) AS landing_name,
       vendor, count(*) AS row_count, coalesce(sum(length(well_name)), 0)::BIGINT AS name_chars
FROM silver_records
GROUP BY ALL
