WITH attempts AS (
    SELECT a.*, started_at, clean_rows, CASE WHEN f.file_id IS NULL THEN 'missing_file' ELSE fault END AS fault
    FROM ${select_funds} a JOIN run_requests USING (run_id)
    LEFT JOIN ${file_faults} f
           ON f.etf_code = a.etf_code AND f.date_of_pull = a.date_of_pull AND f.landed_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY run_id, a.etf_code ORDER BY landed_at DESC, file_id DESC) = 1
), decided AS (
    SELECT *, CASE WHEN NOT registered THEN 'unknown_fund'
                   WHEN num_holdings IS NOT NULL OR count(*) FILTER (fault IS NULL) OVER earlier > 0
                       THEN 'already_loaded'
                   ELSE fault END AS reason
    FROM attempts LEFT JOIN ${all_dates} USING (etf_code, date_of_pull)
    WINDOW earlier AS (PARTITION BY etf_code, date_of_pull ORDER BY started_at, run_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_id, etf_code, date_of_pull,
       CASE WHEN reason IS NULL THEN 'success'
            WHEN reason IN ('already_loaded', 'duplicate_key') THEN 'skipped' ELSE 'failed' END AS status,
       reason, CASE WHEN reason IS NULL THEN clean_rows ELSE 0 END AS num_rows
FROM decided
