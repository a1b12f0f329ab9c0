SELECT file_id, etf_code, date_of_pull, reason, coalesce(cause, reason) AS cause, record_number
FROM ${ingest_backfill} LEFT JOIN ${file_causes} USING (file_id) WHERE status = 'failed'
