SELECT etf_code, count(*) FILTER (weight_pct_old IS NULL) AS new_holdings,
       count(*) FILTER (weight_pct_new IS NULL) AS removed_holdings,
       count(*) FILTER (coalesce(weight_pct_old, 0) <> coalesce(weight_pct_new, 0)) AS changed_holdings
FROM ${snapshot_diff} GROUP BY etf_code
