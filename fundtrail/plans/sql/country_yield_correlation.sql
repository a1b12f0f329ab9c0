WITH moves AS ${country_moves}
SELECT a.country AS country_a, b.country AS country_b, count(*) AS num_dates,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b USING (date_of_pull) WHERE a.country < b.country
GROUP BY a.country, b.country HAVING count(*) >= 20
