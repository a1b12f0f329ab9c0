SELECT etf_code, date_of_pull, count(*) AS num_holdings, sum(weight_pct) AS covered_weight,
       100 * sum(weight_pct * (ytm_pct - intercept - slope * ln(1 + (maturity_date - date_of_pull) / 365.25)))
           / sum(weight_pct) AS spread_bp
FROM (SELECT *, upper(trim(location, ' ')) AS country FROM ${dated_holdings})
JOIN ${country_yield_curves} USING (country, date_of_pull)
WHERE sector NOT IN ('-', 'Sovereign') AND isfinite(weight_pct) AND weight_pct > 0
  AND isfinite(ytm_pct) AND maturity_date > date_of_pull
GROUP BY etf_code, date_of_pull
