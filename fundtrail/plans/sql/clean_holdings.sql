WITH typed AS (
    SELECT *, list_transform(texts[6:], lambda t:
                  CASE WHEN regexp_full_match(t, plain_number) THEN trim(t)::DOUBLE END) AS numbers
    FROM ${file_records}, ${text_rules} WHERE has_weight
), capped AS (
    SELECT * FROM typed WHERE numbers[1] IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY source_row) <= $row_cap
)
SELECT file_id, etf_code, date_of_pull, source_row,
       texts[1] AS ticker, texts[2] AS name, texts[3] AS location, texts[4] AS sector, texts[5] AS maturity,
       numbers[1] AS weight_pct, numbers[2] AS ytm_pct, numbers[3] AS market_value,
       numbers[4] AS notional_value, numbers[5] AS shares, numbers[6] AS price
FROM capped
WHERE 2 * (list_count(texts[:5]) + list_count(numbers) + 2) >= present + 2
