WITH names AS (
    SELECT DISTINCT nullif(ticker, '-') AS ticker, name, maturity_date,
           list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda w: upper(w))) AS words
    FROM ${dated_holdings} WHERE name IS NOT NULL AND maturity_date IS NOT NULL
), unidentified AS (
    SELECT DISTINCT ON (name, maturity_date) * FROM names WHERE ticker IS NULL
), matches AS (
    SELECT u.name, maturity_date, c.ticker AS matched_ticker, c.name AS matched_name,
           len(list_intersect(u.words, c.words)) / greatest(len(list_distinct(u.words || c.words)), 1) AS similarity
    FROM unidentified u JOIN names c USING (maturity_date) WHERE c.ticker IS NOT NULL AND similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY u.name, maturity_date ORDER BY similarity DESC, c.ticker, c.name) = 1
)
SELECT name, maturity_date, matched_ticker, matched_name, similarity
FROM unidentified LEFT JOIN matches USING (name, maturity_date)
