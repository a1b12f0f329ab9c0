SELECT date_of_pull,
       CASE grouping(country, sector) WHEN 0 THEN 'country_sector' WHEN 1 THEN 'country'
                                      WHEN 2 THEN 'sector' ELSE 'total' END AS level,
       country, sector, count(*) AS num_holdings, count(DISTINCT etf_code) AS num_funds,
       round(sum(market_value), 2) AS total_market_value
FROM (SELECT *, upper(trim(location, ' ')) AS country FROM holdings)
GROUP BY date_of_pull, CUBE (country, sector)
