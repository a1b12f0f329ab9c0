SELECT ticker, name, date_of_pull, count(*) AS num_funds, sum(market_value) AS total_market_value,
       first(etf_code ORDER BY market_value DESC NULLS LAST, etf_code) AS top_holder
FROM ${bond_rows} GROUP BY ALL
