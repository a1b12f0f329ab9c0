SELECT etf_code,
       row_number() OVER (PARTITION BY etf_code
                          ORDER BY abs(weight_change) DESC, name NULLS LAST, ticker NULLS LAST,
                                   location_new NULLS LAST, weight_pct_old NULLS LAST, weight_pct_new NULLS LAST,
                                   ytm_pct_old NULLS LAST, ytm_pct_new NULLS LAST)::INT AS place,
       * EXCLUDE (etf_code)
FROM ${snapshot_diff} QUALIFY place <= 20
