WITH points AS (
    SELECT upper(trim(location, ' ')) AS country, date_of_pull, maturity_date, ytm_pct AS y,
           ln(1 + (maturity_date - date_of_pull) / 365.25) AS x
    FROM ${dated_holdings} WHERE sector = 'Sovereign' AND isfinite(ytm_pct) AND maturity_date > date_of_pull
)
SELECT country, date_of_pull, count(*) AS num_points, round(regr_intercept(y, x), 9) AS intercept,
       round(regr_slope(y, x), 9) AS slope, regr_intercept(y, x) + regr_slope(y, x) * ln(11) AS ytm_10y
FROM points WHERE country <> '-' GROUP BY country, date_of_pull HAVING count(DISTINCT maturity_date) >= 3
