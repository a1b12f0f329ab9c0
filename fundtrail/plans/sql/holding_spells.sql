WITH held AS (
    SELECT *, pull - row_number() OVER (PARTITION BY etf_code, ticker, name ORDER BY date_of_pull) AS spell
    FROM (SELECT DISTINCT etf_code, date_of_pull, ticker, name FROM holdings)
    JOIN ${snapshot_calendar} USING (etf_code, date_of_pull)
)
SELECT etf_code, ticker, name, min(date_of_pull) AS first_date, max(date_of_pull) AS last_date,
       count(*) AS num_snapshots, last(next_date ORDER BY date_of_pull) AS exit_date
FROM held GROUP BY etf_code, ticker, name, spell
