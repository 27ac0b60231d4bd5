SELECT p.pull_id, min(p.county) AS county, coalesce(max(ending), 'incomplete') AS status,
       count(records) AS pages_read, count(*) - count(records) AS pages_ignored,
       if(status = 'complete', sum(records), 0)::BIGINT AS record_count
FROM occ_pages p LEFT JOIN pages_followed USING (page_id)
GROUP BY p.pull_id
