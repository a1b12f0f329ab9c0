WITH RECURSIVE links AS (
    SELECT unnest([etf_code_a, etf_code_b]) AS one, unnest([etf_code_b, etf_code_a]) AS other
    FROM ${fund_overlap} WHERE overlap_pct >= 50
), reached (etf_code, relative) AS (
    SELECT DISTINCT etf_code, etf_code FROM holdings
    UNION
    SELECT etf_code, other FROM reached JOIN links ON one = relative
)
SELECT etf_code, min(relative) AS family, count(*) AS family_size FROM reached GROUP BY etf_code
