SELECT etf_code, name, url, header_row, count(DISTINCT file_id) AS num_files, max(landed_at) AS last_landed_at
FROM funds LEFT JOIN holdings_files USING (etf_code) GROUP BY ALL
