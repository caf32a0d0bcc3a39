-- The time up to which files count as loaded.
SELECT coalesce(max(last_processed_time), TIMESTAMP '1970-01-01') FROM ingest_cursor
