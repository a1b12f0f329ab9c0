SELECT etf_code, date_of_pull, sum(weight_pct) AS long_weight,
       sum(weight_pct * ytm_pct) / sum(weight_pct) FILTER (ytm_pct IS NOT NULL) AS weighted_ytm,
       list_sum(max(share, 10)) AS top_ten_share, 1 / sum(share * share) AS effective_holdings
FROM (SELECT *, weight_pct / sum(weight_pct) OVER (PARTITION BY etf_code, date_of_pull) AS share
      FROM holdings WHERE weight_pct > 0)
GROUP BY ALL
