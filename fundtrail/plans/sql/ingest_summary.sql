SELECT status, count(etf_code) AS num_funds, coalesce(string_agg(etf_code, ', ' ORDER BY etf_code), 'None') AS codes
FROM (SELECT unnest(['success', 'skipped', 'failed']) AS status) LEFT JOIN ${ingest_daily_run} USING (status)
GROUP BY status
