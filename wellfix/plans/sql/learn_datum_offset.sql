-- Regression in stages: v on u, the offset on u, and then the two residuals on each other.
WITH examples AS (
    SELECT u, v, unnest(['lon', 'lat']) AS axis, unnest([dlon, dlat]) AS y
    FROM (SELECT (s.surface_longitude + 97.7) / 10 AS u, (s.surface_latitude - 36) / 10 AS v,
                 round((o.surface_longitude - s.surface_longitude) * 1e6) AS dlon,
                 round((o.surface_latitude - s.surface_latitude) * 1e6) AS dlat
          FROM chosen_records o JOIN chosen_records s ON s.uwi_10 = o.uwi_10 AND o.vendor = 'OCC' AND s.vendor = 'SP'
          WHERE abs(dlon) <= 2000 AND abs(dlat) <= 2000
            AND s.surface_longitude BETWEEN -125 AND -65 AND s.surface_latitude BETWEEN 24 AND 50)
), rest AS (
    SELECT *, v - u * regr_slope(v, u) OVER (PARTITION BY axis) AS v_rest FROM examples
), along_v AS (
    SELECT *, CASE WHEN regr_r2(v, u) OVER (PARTITION BY axis) < 1 - 1e-12
                   THEN regr_slope(y, if(isfinite(v_rest), v_rest, NULL)) OVER (PARTITION BY axis) END AS slope_v
    FROM rest
), along_u AS (
    SELECT *, regr_slope(y - slope_v * v, u) OVER (PARTITION BY axis) AS slope_u FROM along_v
)
SELECT axis, count(y) AS pairs, avg(y - f.slope_u * u - f.slope_v * v) AS intercept,
       max(f.slope_u) AS slope_u, max(f.slope_v) AS slope_v, stddev_pop(y - f.slope_u * u - f.slope_v * v) AS rmse
FROM (VALUES ('lon'), ('lat')) a(axis) LEFT JOIN along_u f USING (axis)
GROUP BY axis
