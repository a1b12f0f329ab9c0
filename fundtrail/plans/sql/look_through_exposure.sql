-- Chains are followed one fund at a time, until what is left of them is negligible.
WITH RECURSIVE shares AS (
    SELECT etf_code, CASE WHEN ticker IN (SELECT etf_code FROM holdings) THEN ticker END AS held_fund, location,
           weight_pct / sum(weight_pct) OVER (PARTITION BY etf_code) AS share
    FROM ${latest_holdings} WHERE isfinite(weight_pct) AND weight_pct > 0
), chains (etf_code, reached, depth, scale) AS (
    SELECT DISTINCT etf_code, etf_code, 0, 1::DOUBLE FROM shares
    UNION ALL
    SELECT c.etf_code, held_fund, depth + 1, sum(scale * share)
    FROM chains c JOIN shares s ON s.etf_code = reached
    WHERE held_fund IS NOT NULL AND scale > 1e-100 AND depth < 5000
    GROUP BY c.etf_code, held_fund, depth
)
SELECT c.etf_code, location, 100 * sum(scale * share) AS exposure_pct,
       100 * coalesce(sum(share) FILTER (depth = 0), 0) AS direct_pct
FROM chains c JOIN shares s ON s.etf_code = reached WHERE held_fund IS NULL GROUP BY ALL
