SELECT etf_code, location, date_of_pull, round(sum(weight_pct), 9) AS total_weight,
       count(*) AS num_holdings, avg(ytm_pct) AS avg_ytm
FROM holdings WHERE location IS NOT NULL GROUP BY ALL
