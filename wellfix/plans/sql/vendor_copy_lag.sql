WITH claims AS (
    SELECT vendor, uwi_10, latitude, longitude, srid, min(revised_at) AS made_at,
           count(*) OVER (PARTITION BY vendor) AS made
    FROM converted_revisions
    WHERE uwi_10 IS NOT NULL AND geom IS NOT NULL
    GROUP BY vendor, uwi_10, latitude, longitude, srid
)
SELECT l.vendor AS leader, f.vendor AS follower, count(*) AS shared_claims, f.made AS follower_claims,
       median((epoch_us(f.made_at) - epoch_us(l.made_at)) / 86400e6) AS median_lag_days
FROM claims l JOIN claims f USING (uwi_10, latitude, longitude, srid)
WHERE f.made_at > l.made_at
GROUP BY ALL
