SELECT group_ticker, date_of_pull, count(*) AS num_holdings, sum(market_value) AS total_market_value,
       count(*) FILTER (price <= 0 OR price > 250) AS implausible_prices,
       median(price) FILTER (price > 0 AND price <= 250) AS median_price,
       median(ytm_pct) FILTER (isfinite(ytm_pct)) AS median_ytm
FROM holdings JOIN ${bond_identity_groups} USING (ticker, name) GROUP BY ALL
