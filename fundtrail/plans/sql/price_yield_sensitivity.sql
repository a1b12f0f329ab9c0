SELECT ticker, name, count(*) AS num_points, round(-100 * regr_slope(ln(price), ytm_pct), 9) AS duration,
       round(regr_r2(ln(price), ytm_pct), 9) AS r_squared
FROM holdings WHERE ticker <> '-' AND name IS NOT NULL AND isfinite(ytm_pct) AND isfinite(price) AND price > 0
GROUP BY ticker, name HAVING count(*) >= 10 AND count(DISTINCT ytm_pct) > 1 AND count(DISTINCT price) > 1
