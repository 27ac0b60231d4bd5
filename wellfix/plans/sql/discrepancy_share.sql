SELECT *, floor(10000 * flagged_rows / nullif(triplet_rows, 0) + 0.5) / 100 AS flagged_percent
FROM (SELECT (SELECT count(*) FROM parquet_snapshot_scan) AS triplet_rows,
             (SELECT count(*) FROM discrepancy_report) AS flagged_rows)
