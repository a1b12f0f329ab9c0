SELECT etf_code, date_of_pull, count(*) AS num_holdings, sum(weight_pct) AS total_weight,
       count(*) - count(weight_pct) AS no_weight, count(*) - count(ytm_pct) AS no_ytm,
       count(*) - count(market_value) AS no_market_value,
       count(*) FILTER (ticker IS NULL OR name IS NULL) AS no_identity,
       count(*) FILTER (copies > 1) AS ambiguous_rows, count(*) = 1000 AS at_cap
FROM (SELECT *, count(*) OVER (PARTITION BY etf_code, date_of_pull, ticker, name) AS copies FROM holdings)
GROUP BY etf_code, date_of_pull
