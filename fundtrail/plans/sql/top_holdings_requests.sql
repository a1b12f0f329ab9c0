SELECT request_id, h.*
FROM holdings_requests r JOIN ${fund_stats} USING (etf_code)
JOIN ${ranked_holdings} h ON h.etf_code = r.etf_code AND h.date_of_pull = coalesce(wanted_date, last_date)
JOIN ${all_dates} s ON s.etf_code = h.etf_code AND s.date_of_pull = h.date_of_pull
WHERE place <= CASE WHEN top_n < 0 THEN num_holdings + top_n ELSE coalesce(top_n, 10) END
