WITH restated AS (
    SELECT * FROM ${clean_holdings} SEMI JOIN holdings USING (etf_code, date_of_pull)
), both_sides AS (
    SELECT file_id, etf_code, date_of_pull, ticker, name, weight_pct, ytm_pct, price, true AS in_file FROM restated
    UNION ALL
    SELECT file_id, etf_code, date_of_pull, ticker, name, weight_pct, ytm_pct, price, false
    FROM holdings JOIN (SELECT DISTINCT file_id, etf_code, date_of_pull FROM restated) USING (etf_code, date_of_pull)
), counted AS (
    SELECT * EXCLUDE (in_file), count(*) FILTER (in_file) AS a, count(*) FILTER (NOT in_file) AS b
    FROM both_sides GROUP BY ALL
)
SELECT file_id, etf_code, date_of_pull, sum(least(a, b))::BIGINT AS matching_rows,
       sum(greatest(a - b, 0))::BIGINT AS only_in_file, sum(greatest(b - a, 0))::BIGINT AS only_in_store
FROM counted GROUP BY ALL
