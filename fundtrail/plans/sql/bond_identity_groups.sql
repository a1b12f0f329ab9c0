WITH RECURSIVE labels AS (
    SELECT ticker, name, min(date_of_pull) AS first_seen, max(date_of_pull) AS last_seen
    FROM holdings WHERE ticker <> '-' AND name <> '-' GROUP BY ALL
), links AS (
    SELECT DISTINCT a.ticker AS one, b.ticker AS other FROM labels a JOIN labels b USING (name)
), reached (ticker, relative) AS (
    SELECT DISTINCT ticker, ticker FROM labels
    UNION
    SELECT ticker, other FROM reached JOIN links ON one = relative
)
SELECT ticker, name, group_ticker, count(*) OVER members AS group_size,
       min(first_seen) OVER members AS first_date, max(last_seen) OVER members AS last_date
FROM labels JOIN (SELECT ticker, min(relative) AS group_ticker FROM reached GROUP BY ticker) USING (ticker)
WINDOW members AS (PARTITION BY group_ticker)
