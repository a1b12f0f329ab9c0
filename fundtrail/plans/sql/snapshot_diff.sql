SELECT coalesce(o.etf_code, n.etf_code) AS etf_code, coalesce(o.name, n.name) AS name,
       coalesce(o.ticker, n.ticker) AS ticker, n.location AS location_new,
       o.weight_pct AS weight_pct_old, n.weight_pct AS weight_pct_new,
       coalesce(n.weight_pct, 0) - coalesce(o.weight_pct, 0) AS weight_change,
       o.ytm_pct AS ytm_pct_old, n.ytm_pct AS ytm_pct_new, n.ytm_pct - o.ytm_pct AS ytm_change
FROM (SELECT * FROM holdings WHERE date_of_pull = DATE '2025-09-01') o
FULL JOIN (SELECT * FROM holdings WHERE date_of_pull = DATE '2025-10-01') n
       ON o.etf_code = n.etf_code AND o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name
