SELECT * FROM ${ranked_holdings}
QUALIFY place <= 10 AND date_of_pull = max(date_of_pull) OVER (PARTITION BY etf_code)
