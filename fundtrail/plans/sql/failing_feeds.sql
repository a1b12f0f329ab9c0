WITH outcomes AS (
    SELECT *, max(date_of_pull) FILTER (reason IS NULL OR reason = 'already_loaded') OVER (PARTITION BY etf_code)
                  AS last_good_date
    FROM ${uncapped ingest_backfill}
)
SELECT etf_code, last_good_date, count(DISTINCT date_of_pull) AS failed_dates,
       list_sort(list(DISTINCT reason)) AS reasons
FROM outcomes WHERE date_of_pull > coalesce(last_good_date, DATE '-infinity') GROUP BY ALL
