-- Each position's weight and place on both sides of each two consecutive pulls that hold it.
WITH positions AS (
    SELECT etf_code, date_of_pull, ticker, name, sum(coalesce(weight_pct, 0)) AS weight FROM holdings GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY etf_code, date_of_pull
                                 ORDER BY round(weight, 9) DESC, name NULLS LAST, ticker NULLS LAST)::INT AS place
    FROM positions JOIN ${snapshot_calendar} USING (etf_code, date_of_pull)
)
SELECT coalesce(n.etf_code, o.etf_code) AS etf_code, coalesce(n.date_of_pull, o.next_date) AS date_of_pull,
       coalesce(n.ticker, o.ticker) AS ticker, coalesce(n.name, o.name) AS name,
       coalesce(n.previous_date, o.date_of_pull) AS previous_date,
       o.weight AS old, n.weight AS new, o.place AS place_old, n.place AS place_new
FROM (SELECT * FROM placed WHERE next_date IS NOT NULL) o
FULL JOIN (SELECT * FROM placed WHERE previous_date IS NOT NULL) n
       ON o.etf_code = n.etf_code AND o.date_of_pull = n.previous_date
      AND o.ticker IS NOT DISTINCT FROM n.ticker AND o.name IS NOT DISTINCT FROM n.name
