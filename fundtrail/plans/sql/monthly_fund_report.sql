WITH months AS (
    SELECT etf_code, date_trunc('month', date_of_pull)::DATE AS month,
           count(DISTINCT date_of_pull) AS num_snapshots, max(date_of_pull) AS closing_date
    FROM holdings GROUP BY ALL
), locations AS (
    SELECT etf_code, date_of_pull AS closing_date, location AS top_location,
           round(sum(coalesce(weight_pct, 0)), 9) AS weight
    FROM holdings WHERE location <> '-' GROUP BY etf_code, date_of_pull, location
    QUALIFY row_number() OVER (PARTITION BY etf_code, date_of_pull ORDER BY weight DESC, location) = 1
), closings AS (
    SELECT * FROM months JOIN (
        SELECT etf_code, date_of_pull AS closing_date, count(*) AS num_holdings,
               sum(market_value) AS total_market_value, avg(ytm_pct) AS avg_ytm
        FROM holdings GROUP BY ALL
    ) USING (etf_code, closing_date) LEFT JOIN locations USING (etf_code, closing_date)
)
SELECT c.etf_code, c.month, f.name AS fund_name, c.num_snapshots, c.closing_date, c.num_holdings,
       c.total_market_value, c.avg_ytm, c.top_location, round(c.avg_ytm - p.avg_ytm, 9) AS ytm_change
FROM closings c LEFT JOIN funds f USING (etf_code)
LEFT JOIN closings p ON p.etf_code = c.etf_code AND p.month = c.month - INTERVAL 1 MONTH
