SELECT *, rank() OVER (ORDER BY flagged_share DESC) AS share_rank,
       flagged_share / (SELECT nullif(avg(flagged::INT), 0) FROM triplet_wells) AS lift
FROM (SELECT operator, count(*) AS triplets, count(*) FILTER (w.flagged) AS flagged,
             count(*) FILTER (w.flagged) / count(*) AS flagged_share
      FROM triplet_wells w WHERE operator IS NOT NULL GROUP BY operator HAVING count(*) >= 10)
