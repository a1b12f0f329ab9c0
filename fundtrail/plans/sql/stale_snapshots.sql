WITH contents AS (
    SELECT etf_code, date_of_pull, count(*) AS num_holdings,
           list_sort(list((ticker, name, location, sector, maturity, weight_pct, ytm_pct,
                           market_value, notional_value, shares, price))) AS content
    FROM holdings GROUP BY ALL
), marked AS (
    SELECT *, content IS NOT DISTINCT FROM lag(content) OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS stale
    FROM contents
)
SELECT etf_code, date_of_pull,
       max(date_of_pull) FILTER (NOT stale) OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS unchanged_since,
       num_holdings
FROM marked QUALIFY stale
