-- Every row with its place in its snapshot, heaviest first.
SELECT etf_code, date_of_pull,
       row_number() OVER (PARTITION BY etf_code, date_of_pull
                          ORDER BY weight_pct DESC NULLS LAST, name NULLS LAST, location NULLS LAST,
                                   ytm_pct NULLS LAST, maturity NULLS LAST)::INT AS place,
       name, location, weight_pct, ytm_pct, maturity
FROM holdings
