WITH in_turn AS (
    SELECT file_id, etf_code, header, lag(file_id) OVER fund AS previous_file_id, lag(header) OVER fund AS previous
    FROM ${opened_files} WHERE NOT malformed
    WINDOW fund AS (PARTITION BY etf_code ORDER BY landed_at, file_id)
)
SELECT file_id, etf_code, previous_file_id,
       list_sort(list_distinct(list_filter(header, lambda h: NOT list_contains(previous, h)))) AS added,
       list_sort(list_distinct(list_filter(previous, lambda h: NOT list_contains(header, h)))) AS removed
FROM in_turn WHERE header <> previous
