WITH located AS (
    SELECT file_id, etf_code, CASE WHEN quotes_close THEN
               list_position(list_transform(records, lambda r: list_contains(r, 'Weight (%)')), true) - 1
           END::INT AS found_row
    FROM ${split_files} WHERE has_body
)
SELECT file_id, etf_code, found_row, header_row, coalesce(found_row = header_row, false) AS agrees
FROM located LEFT JOIN funds USING (etf_code)
