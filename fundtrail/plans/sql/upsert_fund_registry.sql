WITH last_edits AS (
    SELECT * FROM fund_edits
    QUALIFY row_number() OVER (PARTITION BY etf_code ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT etf_code, e.name, e.url, e.header_row,
       CASE WHEN f.url IS NULL THEN 'inserted'
            WHEN e.name IS DISTINCT FROM f.name OR e.url <> f.url OR e.header_row <> f.header_row THEN 'updated'
            ELSE 'unchanged' END AS action
FROM last_edits e LEFT JOIN funds f USING (etf_code)
UNION ALL
SELECT etf_code, name, url, header_row, 'unchanged' FROM funds ANTI JOIN last_edits USING (etf_code)
