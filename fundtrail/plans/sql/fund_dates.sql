SELECT date_of_pull, count(*) AS num_holdings FROM holdings WHERE etf_code = 'ALLBND' GROUP BY date_of_pull
