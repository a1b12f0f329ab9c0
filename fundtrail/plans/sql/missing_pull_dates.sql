SELECT etf_code, previous_date, date_of_pull AS next_date, count(*)::INT AS missed_weekdays
FROM (SELECT *, previous_date + unnest(range(1, date_of_pull - previous_date))::INT AS day FROM ${snapshot_calendar})
WHERE isodow(day) <= 5 GROUP BY ALL
