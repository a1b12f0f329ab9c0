WITH store AS (
    SELECT etf_code, date_of_pull FROM holdings
    UNION ALL
    SELECT etf_code, date_of_pull
    FROM ${uncapped clean_raw_records} JOIN ${uncapped reject_duplicate_keys} USING (etf_code, date_of_pull)
    ANTI JOIN holdings USING (etf_code, date_of_pull)
    WHERE duplicate_keys = 0
)
SELECT * FROM (WITH holdings AS (SELECT * FROM store) SELECT * FROM ${fund_stats})
