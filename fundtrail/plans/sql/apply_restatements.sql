WITH contents AS (
    SELECT etf_code, date_of_pull, file_id, max(created_at) AS stored_at,
           count(*) AS num_rows, round(sum(weight_pct), 9) AS total_weight,
           count(*) FILTER (ticker IS NOT NULL AND name IS NOT NULL)
               > count(DISTINCT (ticker, name)) FILTER (ticker IS NOT NULL AND name IS NOT NULL) AS repeats,
           list_sort(list((ticker, name, location, sector, maturity,
                           weight_pct, ytm_pct, market_value, notional_value, shares, price))) AS content
    FROM (SELECT * FROM holdings UNION ALL BY NAME SELECT * FROM ${uncapped clean_holdings}) GROUP BY ALL
), offers AS (
    SELECT * FROM contents JOIN (SELECT DISTINCT file_id, landed_at FROM holdings_files) USING (file_id)
    WHERE NOT repeats
    QUALIFY row_number() OVER (PARTITION BY etf_code, date_of_pull ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT s.etf_code, s.date_of_pull, o.file_id, if(o.file_id IS NULL, 0, s.num_rows) AS superseded_rows,
       coalesce(o.num_rows, s.num_rows) AS num_rows,
       if(o.file_id IS NULL, s.total_weight, o.total_weight) AS total_weight
FROM contents s
LEFT JOIN offers o ON o.etf_code = s.etf_code AND o.date_of_pull = s.date_of_pull
                  AND o.landed_at > s.stored_at AND o.content IS DISTINCT FROM s.content
WHERE s.file_id IS NULL
