WITH dated AS (SELECT * FROM holdings JOIN ${snapshot_calendar} USING (etf_code, date_of_pull))
SELECT coalesce(n.etf_code, o.etf_code) AS etf_code, coalesce(n.date_of_pull, o.next_date) AS date_of_pull,
       coalesce(n.previous_date, o.date_of_pull) AS previous_date,
       count(*) FILTER (o.weight_pct IS NULL) AS new_holdings,
       count(*) FILTER (n.weight_pct IS NULL) AS removed_holdings,
       count(*) FILTER (coalesce(o.weight_pct, 0) <> coalesce(n.weight_pct, 0)) AS changed_holdings
FROM (SELECT * FROM dated WHERE next_date IS NOT NULL) o
FULL JOIN (SELECT * FROM dated WHERE previous_date IS NOT NULL) n
       ON o.etf_code = n.etf_code AND o.date_of_pull = n.previous_date
      AND o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name
GROUP BY ALL
