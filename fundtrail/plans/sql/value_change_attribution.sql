SELECT etf_code, date_of_pull, previous_date, count(*) FILTER (usable) AS num_bonds,
       round(coalesce(sum(old_shares * (price - old_price)) FILTER (usable), 0), 2) AS price_effect,
       round(coalesce(sum((shares - old_shares) * price) FILTER (usable), 0), 2) AS trade_effect
FROM (SELECT *, isfinite(price) AND isfinite(shares) AND isfinite(old_price) AND isfinite(old_shares) AS usable
      FROM ${continuing_bonds})
WHERE previous_date IS NOT NULL GROUP BY ALL
