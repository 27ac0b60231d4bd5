WITH texts AS (
    SELECT *, regexp_replace(@tidy(raw), ' +', ' ', 'g') AS tidy
    FROM (SELECT vendor, uwi_10, unnest(['county', 'operator', 'well_name', 'well_number']) AS field_name,
                 unnest([county, operator, well_name, well_number]) AS raw
          FROM chosen_records)
    WHERE tidy IS NOT NULL
), pairs AS (
    -- levenshtein counts bytes, so each pair's characters are first mapped to one byte each.
    SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, field_name, a.raw = b.raw AS same_raw,
           a.tidy = b.tidy AS same_tidy,
           array_to_string(list_distinct(regexp_extract_all(a.tidy || b.tidy, '(?s).')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(a.tidy, letters, bytes), translate(b.tidy, letters, bytes)) AS edits
    FROM texts a JOIN texts b USING (uwi_10, field_name)
    WHERE a.vendor < b.vendor
)
SELECT vendor_a, vendor_b, field_name, count(edits) AS compared, count(*) FILTER (same_raw) AS equal_raw,
       count(*) FILTER (same_tidy) AS equal_tidy, count(*) FILTER (edits <= 2) AS near_equal
FROM (SELECT *, unnest(['county', 'operator', 'well_name', 'well_number']) AS field_name
      FROM (VALUES ('ENV', 'OCC'), ('ENV', 'SP'), ('OCC', 'SP')) v(vendor_a, vendor_b))
LEFT JOIN pairs USING (vendor_a, vendor_b, field_name)
GROUP BY ALL
