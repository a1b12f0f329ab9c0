SELECT id, etf_code, date_of_pull, ticker, name, price,
       median(price) OVER quotes AS median_price, count(*) OVER quotes AS num_funds
FROM ${bond_rows} WHERE isfinite(price)
WINDOW quotes AS (PARTITION BY ticker, name, date_of_pull)
QUALIFY num_funds >= 3 AND round(abs(price - median_price) - 0.02 * abs(median_price), 9) > 0
