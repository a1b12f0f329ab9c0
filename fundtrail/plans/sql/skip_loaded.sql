SELECT etf_code, date_of_pull, count(DISTINCT file_id) AS num_files, min(landed_at) AS first_landed_at,
       etf_code IN (SELECT etf_code FROM funds) AS registered
FROM holdings_files ANTI JOIN holdings USING (etf_code, date_of_pull)
WHERE date_of_pull IS NOT NULL GROUP BY etf_code, date_of_pull
