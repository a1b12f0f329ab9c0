WITH fields AS (
    SELECT etf_code,
           unnest(['weight_pct', 'ytm_pct', 'market_value', 'notional_value', 'shares', 'price']) AS column_name,
           unnest([raw_weight_pct, raw_ytm_pct, raw_market_value, raw_notional_value, raw_shares, raw_price]) AS text
    FROM raw_records
), fates AS (
    SELECT *, count(*) OVER (PARTITION BY etf_code, column_name, text) AS copies,
           CASE WHEN text IS NULL THEN 'absent' WHEN list_contains(missing, text) THEN 'missing'
                WHEN regexp_full_match(text, plain_number) THEN 'parsed' ELSE 'lost' END AS fate
    FROM fields, ${text_rules}
)
SELECT etf_code, column_name,
       count(*) FILTER (fate = 'absent') AS absent, count(*) FILTER (fate = 'missing') AS missing,
       count(*) FILTER (fate = 'parsed') AS parsed, count(*) FILTER (fate = 'lost') AS lost,
       first(text ORDER BY copies DESC, text) FILTER (fate = 'lost') AS commonest_lost
FROM fates GROUP BY ALL
