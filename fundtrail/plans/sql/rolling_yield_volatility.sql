WITH observed AS (SELECT * FROM ${bond_rows} WHERE isfinite(ytm_pct))
SELECT etf_code, ticker, name, o.date_of_pull, count(*) AS num_observations, avg(t.ytm_pct) AS mean_ytm,
       stddev_samp(t.ytm_pct) AS stddev_ytm
FROM observed o JOIN observed t USING (etf_code, ticker, name)
WHERE o.date_of_pull - t.date_of_pull BETWEEN 0 AND 29 GROUP BY ALL
