WITH marked AS (
    SELECT *, lag(revised_at) OVER (PARTITION BY vendor, uwi_10 ORDER BY revised_at) AS previous,
           revised_at > previous + INTERVAL 30 MINUTES AS starts
    FROM (SELECT DISTINCT revision_id, vendor, uwi_10, revised_at FROM header_revisions WHERE uwi_10 IS NOT NULL)
)
SELECT vendor, uwi_10, min(revised_at) AS started_at, max(revised_at) AS ended_at, count(*) AS revisions,
       last(revision_id ORDER BY revised_at, revision_id) AS last_revision_id
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vendor, uwi_10 ORDER BY revised_at) AS session FROM marked)
GROUP BY vendor, uwi_10, session
