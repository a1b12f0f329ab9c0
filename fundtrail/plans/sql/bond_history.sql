SELECT date_of_pull, etf_code, name, ticker, location, weight_pct, ytm_pct, price, market_value
FROM holdings
WHERE etf_code = 'ALLBND'
  AND translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%valdorra%'
