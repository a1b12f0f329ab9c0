WITH asked AS (
    SELECT DISTINCT run_id, make_timestamp(epoch_us(started_at))::DATE AS date_of_pull,
           unnest(coalesce(etf_codes, (SELECT list(etf_code) FROM funds))) AS etf_code
    FROM run_requests
)
SELECT run_id, etf_code, date_of_pull, header_row IS NOT NULL AS registered, url, header_row
FROM asked LEFT JOIN funds USING (etf_code) WHERE etf_code IS NOT NULL
