WITH snapshots AS (
    SELECT etf_code, date_of_pull, count(*) AS size, sum(market_value) AS total_market_value
    FROM holdings GROUP BY ALL
)
SELECT request_id, date_of_pull, (wanted_date - date_of_pull)::INT AS age_days,
       coalesce(size, 0) AS num_holdings, total_market_value
FROM holdings_requests r
LEFT JOIN snapshots s ON s.etf_code = r.etf_code AND date_of_pull <= coalesce(wanted_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date_of_pull DESC) = 1
