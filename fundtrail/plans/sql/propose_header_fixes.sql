WITH latest AS (
    SELECT etf_code, list(found_row ORDER BY landed_at DESC, file_id DESC) AS found
    FROM ${locate_header_rows} JOIN (SELECT DISTINCT file_id, landed_at FROM holdings_files) USING (file_id)
    WHERE found_row IS NOT NULL GROUP BY etf_code
)
SELECT etf_code, name, url, found[1] AS header_row, funds.header_row AS old_header_row
FROM funds JOIN latest USING (etf_code) WHERE found[1] = found[2] AND found[1] <> funds.header_row
