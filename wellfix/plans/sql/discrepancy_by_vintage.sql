SELECT spud_decade, count(*) AS triplets, count(*) FILTER (spread_m > 100) AS over_100,
       count(*) FILTER (spread_m > 500) AS over_500, median(spread_m) AS median_m
FROM (SELECT spread_m,
             (SELECT floor(year(min(spuddate)) / 10) * 10 FROM env_headers WHERE api_uwi_unformatted = uwi_10)::INT
                 AS spud_decade
      FROM triplet_wells)
GROUP BY spud_decade
