WITH described AS (
    SELECT repo_id, uwi, @tidy(state) AS in_state, @tidy(county) AS in_county,
           nullif(regexp_extract(@tidy(congress), '^(T[0-9]+[NS] R[0-9]+[EW]) S[0-9]+$', 1), '') AS township,
           CASE WHEN @in_range(geom) THEN geom END AS own
    FROM current_documents
), centers AS (
    SELECT in_state, in_county, township, count(*) AS support,
           {lon: list_sort(list(own.lon))[(count(*) + 1) // 2],
            lat: list_sort(list(own.lat))[(count(*) + 1) // 2]} AS center
    FROM described WHERE own IS NOT NULL GROUP BY in_state, in_county, township
)
SELECT repo_id, uwi, township,
       CASE WHEN own IS NOT NULL THEN 'reported' WHEN center IS NOT NULL THEN 'township' ELSE 'none' END AS origin,
       coalesce(own.lon, center.lon) AS lon, coalesce(own.lat, center.lat) AS lat,
       coalesce(support, 0) AS support, @geodesic_m(own, center) AS offset_m
FROM described LEFT JOIN centers USING (in_state, in_county, township)
