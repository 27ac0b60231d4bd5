SELECT vendor, count(*) AS wells, count(*) FILTER (error_m <= 30) AS within_30,
       count(*) FILTER (error_m > 500) AS over_500,
       quantile_cont(error_m, 0.5) AS median_m, quantile_cont(error_m, 0.9) AS p90_m
FROM vendor_errors
WHERE error_m IS NOT NULL
GROUP BY vendor
