WITH current AS (
    SELECT * FROM ${bond_rows} JOIN ${fund_stats} USING (etf_code) WHERE date_of_pull = last_date AND weight_pct > 0
)
SELECT a.etf_code AS etf_code_a, b.etf_code AS etf_code_b, count(*) AS shared_bonds,
       round(sum(least(a.weight_pct, b.weight_pct)), 9) AS overlap_pct
FROM current a JOIN current b USING (ticker, name) WHERE a.etf_code < b.etf_code
GROUP BY ALL HAVING overlap_pct >= 25
