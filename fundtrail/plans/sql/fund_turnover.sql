SELECT etf_code, date_trunc('month', date_of_pull)::DATE AS month, count(DISTINCT date_of_pull) AS num_steps,
       round(sum(CASE WHEN old = new THEN 0 ELSE abs(coalesce(new, 0) - coalesce(old, 0)) END) / 2, 9)
           AS turnover_pct,
       count(*) FILTER (old IS NULL) AS entries, count(*) FILTER (new IS NULL) AS exits
FROM ${position_steps} GROUP BY ALL
