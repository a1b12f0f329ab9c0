WITH decided AS (
    SELECT *, CASE WHEN fault = 'unknown_fund' THEN fault
                   WHEN num_holdings IS NOT NULL OR count(*) FILTER (fault IS NULL) OVER earlier > 0
                       THEN 'already_loaded'
                   ELSE fault END AS reason
    FROM ${file_faults} LEFT JOIN ${all_dates} USING (etf_code, date_of_pull)
    WINDOW earlier AS (PARTITION BY etf_code, date_of_pull ORDER BY landed_at, file_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_id, etf_code, date_of_pull,
       CASE WHEN reason IS NULL THEN 'success'
            WHEN reason IN ('already_loaded', 'null_key', 'duplicate_key') THEN 'skipped'
            ELSE 'failed' END AS status,
       reason, CASE WHEN reason IS NULL THEN clean_rows ELSE 0 END AS num_rows
FROM decided
