-- What is wrong with each file that is malformed or has no weight column.
WITH examined AS (
    SELECT file_id, malformed, found_row, header_row, len(records) AS num_records, quotes_close, header,
           list_position(list_transform(data, lambda r: len(r) > len(header)), true) AS first_long
    FROM ${opened_files} JOIN ${split_files} USING (file_id) JOIN ${locate_header_rows} USING (file_id)
    WHERE malformed OR NOT list_contains(header, 'Weight (%)')
), before_open_quote AS (
    SELECT * REPLACE (regexp_extract(
               regexp_replace(body, '^\x{FEFF}', '') || chr(10), '^(?:(?:' || field || ',)*' || field || '[\r\n])*'
           ) AS body)
    FROM holdings_files, (SELECT '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?' AS field)
), whole_records AS (
    WITH holdings_files AS (SELECT * EXCLUDE (field) FROM before_open_quote)
    SELECT file_id, len(records) AS num_whole FROM ${split_files}
)
SELECT file_id,
       CASE WHEN num_records = 0 AND quotes_close THEN 'empty_file'
            WHEN NOT quotes_close THEN 'unclosed_quote'
            WHEN found_row <> header_row THEN 'header_moved'
            WHEN header IS NULL THEN 'no_header_record'
            WHEN malformed THEN 'long_record'
            ELSE 'missing_weight_column' END AS cause,
       CASE cause WHEN 'unclosed_quote' THEN num_whole
                  WHEN 'header_moved' THEN found_row
                  WHEN 'long_record' THEN header_row + first_long END::INT AS record_number
FROM examined JOIN whole_records USING (file_id)
