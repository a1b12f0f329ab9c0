SELECT etf_code, date_of_pull, count(*) AS num_rows, sum(weight_pct) AS total_weight, is_new
FROM ${backfilled_holdings} GROUP BY ALL
