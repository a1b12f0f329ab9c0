SELECT etf_code, date_of_pull, source_row,
       texts[1] AS ticker, texts[2] AS name, texts[3] AS location, texts[4] AS sector, texts[5] AS maturity,
       numbers[1] AS weight_pct, numbers[2] AS ytm_pct, numbers[3] AS market_value,
       numbers[4] AS notional_value, numbers[5] AS shares, numbers[6] AS price
FROM ${archived_record_fates} WHERE fate = 'kept'
