SELECT uwi_10, vendor_a, vendor_b, distance_m,
       CASE WHEN @zero_point(p) OR @zero_point(q) THEN 'zero_point'
            WHEN @geodesic_m(p_swapped, q) <= 500 OR @geodesic_m(p, q_swapped) <= 500 THEN 'swapped_axes'
            WHEN NOT (@in_range(p) AND @in_range(q)) THEN 'out_of_range'
            WHEN @geodesic_m(p, q_mirrored) <= 500 THEN 'longitude_sign'
            WHEN @geodesic_m(p_shifted, q) <= 10 OR @geodesic_m(p, q_shifted) <= 10 THEN 'datum'
            ELSE 'unexplained' END AS cause
FROM (SELECT *, @point(p.lat, p.lon) AS p_swapped, @point(q.lat, q.lon) AS q_swapped,
    @point(-q.lon, q.lat) AS q_mirrored,
             @from_nad27(p.lon, p.lat) AS p_shifted, @from_nad27(q.lon, q.lat) AS q_shifted
      FROM chosen_pairs WHERE distance_m IS NULL OR distance_m > 25)
