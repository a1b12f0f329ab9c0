SELECT date_of_pull, etf_code, count(*) AS num_holdings FROM holdings GROUP BY ALL
