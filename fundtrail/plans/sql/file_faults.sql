-- Why each file could not be stored even if its snapshot were new; null if it could.
WITH cleaned AS (
    SELECT file_id, count(*) AS clean_rows,
           count(*) FILTER (ticker IS NOT NULL AND name IS NOT NULL)
               > count(DISTINCT (ticker, name)) FILTER (ticker IS NOT NULL AND name IS NOT NULL) AS repeats
    FROM ${clean_holdings} GROUP BY file_id
), files AS (
    SELECT DISTINCT file_id, etf_code, date_of_pull, landed_at, body IS NULL AS failed FROM holdings_files
)
SELECT f.file_id, f.etf_code, f.date_of_pull, f.landed_at, clean_rows,
       CASE WHEN f.etf_code NOT IN (SELECT etf_code FROM funds) THEN 'unknown_fund'
            WHEN failed THEN 'missing_file'
            WHEN malformed THEN 'malformed_file'
            WHEN NOT list_contains(header, 'Weight (%)') THEN 'missing_weight_column'
            WHEN clean_rows IS NULL THEN 'no_rows'
            WHEN f.date_of_pull IS NULL THEN 'null_key'
            WHEN repeats THEN 'duplicate_key' END AS fault
FROM files f LEFT JOIN ${opened_files} USING (file_id) LEFT JOIN cleaned USING (file_id)
