SELECT etf_code, ticker, name, min(date_of_pull) OVER (PARTITION BY etf_code, ticker, name) AS first_date,
       date_of_pull AS last_date, weight_pct, ytm_pct, price,
       date_of_pull = max(date_of_pull) OVER (PARTITION BY etf_code) AS is_held
FROM holdings
QUALIFY row_number() OVER (PARTITION BY etf_code, ticker, name ORDER BY date_of_pull DESC, id) = 1
