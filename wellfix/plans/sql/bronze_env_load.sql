SELECT * EXCLUDE (line_id) FROM record_feed_ingest
