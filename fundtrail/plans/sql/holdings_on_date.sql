SELECT * FROM holdings WHERE date_of_pull = DATE '2025-09-01'
