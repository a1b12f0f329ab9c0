SELECT file_id, etf_code, date_of_pull, cause, record_number
FROM ${opened_files} JOIN ${file_causes} USING (file_id) WHERE malformed
