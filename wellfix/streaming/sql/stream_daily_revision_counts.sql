SELECT vendor, revised_at::DATE AS revised_day, count(*) AS revisions, count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (NOT is_deleted AND status <> 'ok') AS without_point,
       count(*) FILTER (received_at > revised_at + INTERVAL 24 HOURS) AS late_arrivals
FROM converted_revisions
GROUP BY ALL
