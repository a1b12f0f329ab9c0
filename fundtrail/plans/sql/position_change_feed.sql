SELECT etf_code, date_of_pull, ticker, name, previous_date,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'reweighted' END AS change,
       round(old, 9) AS weight_old, round(new, 9) AS weight_new
FROM ${position_steps} WHERE weight_old IS DISTINCT FROM weight_new
