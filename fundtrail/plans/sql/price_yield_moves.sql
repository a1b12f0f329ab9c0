SELECT etf_code, ticker, name, date_of_pull, lag(date_of_pull) OVER bond AS previous_date,
       100 * (price - lag(price) OVER bond) / lag(price) OVER bond AS price_change_pct,
       ytm_pct - lag(ytm_pct) OVER bond AS ytm_change,
       (price_change_pct > 0 AND ytm_change > 0) OR (price_change_pct < 0 AND ytm_change < 0) AS same_direction
FROM ${bond_rows} WHERE isfinite(ytm_pct) AND isfinite(price) AND price > 0
WINDOW bond AS (PARTITION BY etf_code, ticker, name ORDER BY date_of_pull)
QUALIFY previous_date IS NOT NULL
