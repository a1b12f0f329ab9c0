WITH marked AS (
    SELECT *, ticker IS NOT NULL AND name IS NOT NULL
              AND count(*) OVER (PARTITION BY etf_code, date_of_pull, ticker, name) > 1 AS collides
    FROM ${clean_raw_records}
)
SELECT etf_code, date_of_pull, count(*) AS num_rows,
       count(DISTINCT (ticker, name)) FILTER (collides) AS duplicate_keys,
       min(source_row) FILTER (collides) AS first_bad_row,
       CASE WHEN bool_or(collides) THEN 0 ELSE count(*) END AS stored_rows
FROM marked GROUP BY etf_code, date_of_pull
