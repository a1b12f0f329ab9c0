-- The eleven fields of each archived record, with missing tokens as null.
WITH listed AS (
    SELECT *, [raw_ticker, raw_name, raw_location, raw_sector, raw_maturity, raw_weight_pct, raw_ytm_pct,
               raw_market_value, raw_notional_value, raw_shares, raw_price] AS fields
    FROM raw_records
)
SELECT etf_code, date_of_pull, source_row, raw_weight_pct IS NOT NULL AS has_weight, list_count(fields) AS present,
       list_transform(fields, lambda t: CASE WHEN NOT list_contains(missing, t) THEN t END) AS texts
FROM listed, ${text_rules}
