SELECT count(*) AS three_vendor_count FROM silver_records
