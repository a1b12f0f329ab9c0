SELECT * EXCLUDE (created_at) FROM holdings
