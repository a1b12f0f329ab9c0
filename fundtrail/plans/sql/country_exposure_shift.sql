WITH sides AS (
    SELECT *, date_of_pull = DATE '2025-09-01' AS is_old,
           count(DISTINCT date_of_pull) OVER (PARTITION BY etf_code, ticker, name) = 1 AS on_one_date
    FROM holdings WHERE date_of_pull IN (DATE '2025-09-01', DATE '2025-10-01')
    QUALIFY count(DISTINCT date_of_pull) OVER (PARTITION BY etf_code) = 2
), sums AS (
    SELECT etf_code, location,
           coalesce(sum(weight_pct) FILTER (is_old), 0) AS old,
           coalesce(sum(weight_pct) FILTER (NOT is_old), 0) AS new,
           coalesce(sum(weight_pct) FILTER (on_one_date AND NOT is_old), 0) AS entered,
           coalesce(sum(weight_pct) FILTER (on_one_date AND is_old), 0) AS exited
    FROM sides WHERE location IS NOT NULL GROUP BY ALL
)
SELECT etf_code, location, round(old, 9) AS weight_old, round(new, 9) AS weight_new,
       round(new - old, 9) AS weight_change, round(entered, 9) AS entered_weight, round(exited, 9) AS exited_weight
FROM sums
