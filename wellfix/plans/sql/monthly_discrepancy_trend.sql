WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(revised_at))::TIMESTAMP, max(revised_at),
               INTERVAL 1 MONTH)) AS start
    FROM compared_revisions
), at_end AS (
    FROM months JOIN revision_states ON revised_at < start + INTERVAL 1 MONTH
    QUALIFY step = max(step) OVER (PARTITION BY start, uwi_10)
)
SELECT start::DATE AS month_start,
       count(*) FILTER ((env IS NOT NULL)::INT + (occ IS NOT NULL)::INT + (sp IS NOT NULL)::INT >= 2) AS compared,
       count(*) FILTER (w.disputed) AS disputed, count(*) FILTER (w.disputed AND NOT was_disputed) AS newly_disputed,
       count(*) FILTER (was_disputed AND NOT w.disputed) AS no_longer_disputed
FROM (SELECT *, lag(disputed, 1, false) OVER (PARTITION BY uwi_10 ORDER BY start) AS was_disputed FROM at_end) w
GROUP BY start
