WITH factors AS (
    SELECT etf_code, date_of_pull, count(*) FILTER (usable) AS num_bonds,
           coalesce(sum(old_weight * price / old_price) FILTER (usable) / sum(old_weight) FILTER (usable), 1) AS factor
    FROM (SELECT *, isfinite(old_weight) AND old_weight > 0 AND old_price > 0 AND price > 0
                    AND price / old_price BETWEEN 0.5 AND 2 AS usable
          FROM ${continuing_bonds})
    GROUP BY ALL
)
SELECT *, 100 * product(factor) OVER (PARTITION BY etf_code ORDER BY date_of_pull) AS index_level FROM factors
