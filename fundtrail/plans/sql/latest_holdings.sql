SELECT * FROM holdings QUALIFY date_of_pull = max(date_of_pull) OVER (PARTITION BY etf_code)
