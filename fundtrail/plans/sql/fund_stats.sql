SELECT etf_code, count(*) AS records, count(DISTINCT date_of_pull) AS dates,
       min(date_of_pull) AS first_date, max(date_of_pull) AS last_date
FROM holdings GROUP BY etf_code
