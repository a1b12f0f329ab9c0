WITH sides AS (
    SELECT compare_id, date_of_pull = date1 AS is_old, date_of_pull = date2 AS is_new, ticker, name, weight_pct
    FROM compare_requests JOIN holdings USING (etf_code) WHERE date_of_pull IN (date1, date2)
), pairs AS (
    SELECT coalesce(o.compare_id, n.compare_id) AS paired_for, o.weight_pct AS old, n.weight_pct AS new
    FROM (SELECT * FROM sides WHERE is_old) o FULL JOIN (SELECT * FROM sides WHERE is_new) n
      ON o.compare_id = n.compare_id AND o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name
)
SELECT compare_id, count(paired_for) AS num_pairs,
       count(paired_for) FILTER (old IS NULL) AS new_holdings,
       count(paired_for) FILTER (new IS NULL) AS removed_holdings,
       count(paired_for) FILTER (coalesce(old, 0) <> coalesce(new, 0)) AS changed_holdings
FROM compare_requests LEFT JOIN pairs ON paired_for = compare_id GROUP BY compare_id
