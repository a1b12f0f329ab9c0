SELECT file_id, etf_code, date_of_pull, source_row,
       texts[1] AS raw_ticker, texts[2] AS raw_name, texts[3] AS raw_location, texts[4] AS raw_sector,
       texts[5] AS raw_maturity, texts[6] AS raw_weight_pct, texts[7] AS raw_ytm_pct,
       texts[8] AS raw_market_value, texts[9] AS raw_notional_value, texts[10] AS raw_shares,
       texts[11] AS raw_price
FROM ${file_records}
