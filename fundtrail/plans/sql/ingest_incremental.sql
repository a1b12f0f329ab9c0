SELECT * EXCLUDE (file_id) FROM ${clean_holdings}
WHERE file_id IN (SELECT file_id FROM ${ingest_backfill} WHERE status = 'success')
