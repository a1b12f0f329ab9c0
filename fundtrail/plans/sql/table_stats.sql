SELECT count(*) AS total_records, min(date_of_pull) AS first_date, max(date_of_pull) AS last_date FROM holdings
