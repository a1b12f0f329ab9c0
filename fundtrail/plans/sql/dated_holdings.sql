-- Holdings with the day on which each matures, null if it is not written as one.
WITH parsed AS (
    SELECT *, coalesce(try_strptime(maturity, '%b %d, %Y'), try_strptime(maturity, '%Y-%m-%d'))::DATE AS day
    FROM holdings
)
SELECT * EXCLUDE (day),
       CASE WHEN year(day) > 0 AND maturity IN (strftime(day, '%b %d, %Y'), strftime(day, '%Y-%m-%d'))
            THEN day END AS maturity_date
FROM parsed
