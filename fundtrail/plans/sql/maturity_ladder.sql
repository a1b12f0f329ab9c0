SELECT etf_code, date_of_pull, year(maturity_date)::INT AS maturity_year, count(*) AS num_holdings,
       round(sum(weight_pct), 9) AS total_weight, avg(ytm_pct) AS avg_ytm
FROM ${dated_holdings} GROUP BY ALL
