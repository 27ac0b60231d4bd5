SELECT from_vendor, from_status, to_vendor, first(to_status ORDER BY votes DESC, to_status) AS to_status,
       sum(votes)::BIGINT AS wells, max(votes) AS matching_wells, matching_wells / wells AS confidence
FROM (SELECT a.vendor AS from_vendor, @tidy(a.well_status) AS from_status,
             b.vendor AS to_vendor, @tidy(b.well_status) AS to_status, count(*) AS votes
      FROM chosen_records a JOIN chosen_records b ON a.uwi_10 = b.uwi_10 AND a.vendor <> b.vendor
      WHERE from_status IS NOT NULL AND to_status IS NOT NULL
      GROUP BY ALL)
GROUP BY from_vendor, from_status, to_vendor
