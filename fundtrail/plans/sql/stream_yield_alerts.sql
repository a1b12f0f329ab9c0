WITH accepted AS (
    SELECT * FROM holdings WHERE ticker <> '-' AND name IS NOT NULL AND isfinite(ytm_pct)
    QUALIFY date_of_pull > coalesce(max(date_of_pull) OVER (
        PARTITION BY etf_code, ticker, name ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), DATE '-infinity')
)
SELECT etf_code, ticker, name, date_of_pull, ytm_pct, lag(date_of_pull) OVER bond AS previous_date,
       lag(ytm_pct) OVER bond AS previous_ytm, round(ytm_pct - previous_ytm, 9) AS ytm_change
FROM accepted WINDOW bond AS (PARTITION BY etf_code, ticker, name ORDER BY date_of_pull)
QUALIFY abs(ytm_change) >= 0.5
