-- The header and data records of each file that has a body and a registered fund.
SELECT file_id, etf_code, date_of_pull, landed_at,
       records[header_row::BIGINT + 1] AS header,
       records[header_row::BIGINT + 2:] AS data,
       header IS NULL OR NOT quotes_close
           OR coalesce(list_max(list_transform(records[header_row::BIGINT + 2:], lambda r: len(r))), 0) > len(header)
           AS malformed
FROM ${split_files} JOIN funds USING (etf_code)
WHERE has_body
