-- Each snapshot with its fund's pulls before and after it.
SELECT etf_code, date_of_pull, lag(date_of_pull) OVER fund AS previous_date,
       lead(date_of_pull) OVER fund AS next_date, row_number() OVER fund AS pull
FROM ${all_dates} WINDOW fund AS (PARTITION BY etf_code ORDER BY date_of_pull)
