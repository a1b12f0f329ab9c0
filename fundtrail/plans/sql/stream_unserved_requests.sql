SELECT * FROM (SELECT DISTINCT run_id, unnest(etf_codes) AS etf_code, started_at FROM run_requests) r
WHERE etf_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM holdings_files f
    WHERE f.etf_code = r.etf_code AND body IS NOT NULL
      AND date_of_pull = make_timestamp(epoch_us(started_at))::DATE
      AND epoch_us(landed_at) - epoch_us(started_at) BETWEEN -24 * 3600000000 AND 3600000000
)
