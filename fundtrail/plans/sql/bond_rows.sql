-- The first row of each bond in each snapshot.
SELECT * FROM holdings WHERE ticker <> '-' AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY etf_code, date_of_pull, ticker, name ORDER BY id) = 1
