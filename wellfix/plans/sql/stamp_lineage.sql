SELECT record_id, vendor, row_created FROM silver_records
