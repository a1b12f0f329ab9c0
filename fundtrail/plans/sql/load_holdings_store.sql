WITH refused AS (
    SELECT etf_code, date_of_pull FROM holdings WHERE ticker IS NOT NULL AND name IS NOT NULL
    GROUP BY etf_code, date_of_pull, ticker, name HAVING count(*) > 1
)
SELECT etf_code, date_of_pull,
       row_number() OVER (PARTITION BY etf_code, date_of_pull ORDER BY id)::INT AS source_row,
       * EXCLUDE (id, etf_code, date_of_pull)
FROM holdings ANTI JOIN refused USING (etf_code, date_of_pull)
