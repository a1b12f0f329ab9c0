WITH downloads AS (
    SELECT * FROM ${file_faults}
    QUALIFY row_number() OVER (PARTITION BY etf_code, date_of_pull ORDER BY landed_at DESC, file_id DESC) = 1
), decided AS (
    SELECT *, CASE WHEN num_holdings IS NOT NULL THEN 'already_loaded'
                   WHEN file_id IS NULL THEN 'missing_file' ELSE fault END AS reason
    FROM (SELECT etf_code, DATE '2025-10-06' AS date_of_pull FROM funds)
    LEFT JOIN downloads USING (etf_code, date_of_pull) LEFT JOIN ${all_dates} USING (etf_code, date_of_pull)
)
SELECT etf_code, date_of_pull,
       CASE WHEN reason IS NULL THEN 'success'
            WHEN reason IN ('already_loaded', 'duplicate_key') THEN 'skipped' ELSE 'failed' END AS status,
       reason, CASE WHEN reason IS NULL THEN clean_rows ELSE 0 END AS num_rows
FROM decided
