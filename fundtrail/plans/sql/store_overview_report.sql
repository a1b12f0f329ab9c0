WITH latest AS (
    SELECT etf_code, count(*) AS size, list_sum(max(weight_pct, 10)) AS top_ten_weight
    FROM ${latest_holdings} GROUP BY etf_code
)
SELECT etf_code, url IS NOT NULL AS registered, name AS fund_name, coalesce(records, 0) AS records, last_date,
       (max(last_date) OVER () - last_date)::INT AS days_behind, coalesce(size, 0) AS latest_rows, top_ten_weight
FROM ${fund_stats} JOIN latest USING (etf_code) FULL JOIN funds USING (etf_code)
