-- The median one-day change in yield of each country's bonds.
WITH observed AS (SELECT * FROM ${bond_rows} WHERE isfinite(ytm_pct))
SELECT upper(trim(n.location, ' ')) AS country, n.date_of_pull, round(median(n.ytm_pct - o.ytm_pct), 9) AS move
FROM observed n JOIN observed o USING (etf_code, ticker, name)
WHERE o.date_of_pull = n.date_of_pull - 1 AND country <> '-' GROUP BY ALL
