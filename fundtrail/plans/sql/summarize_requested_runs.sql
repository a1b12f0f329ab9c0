SELECT run_id, status, timezone('UTC', started_at)::DATE AS date_of_pull, count(etf_code) AS num_funds,
       coalesce(string_agg(etf_code, ', ' ORDER BY list_position(etf_codes, etf_code), etf_code), 'None') AS codes
FROM (SELECT *, unnest(['success', 'skipped', 'failed']) AS status FROM run_requests)
LEFT JOIN ${ingest_requested_runs} USING (run_id, status)
GROUP BY run_id, status, started_at
