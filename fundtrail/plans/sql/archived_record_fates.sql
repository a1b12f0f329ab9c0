-- Each archived record, typed, with the first rule that drops it.
WITH typed AS (
    SELECT *, list_transform(texts[6:], lambda t:
                  CASE WHEN regexp_full_match(t, plain_number) THEN trim(t)::DOUBLE END) AS numbers
    FROM ${archived_records}, ${text_rules}
)
SELECT etf_code, date_of_pull, source_row, texts, numbers,
       CASE WHEN NOT has_weight THEN 'no_weight_column'
            WHEN numbers[1] = 0 THEN 'zero_weight'
            WHEN count(*) FILTER (has_weight AND numbers[1] IS DISTINCT FROM 0)
                     OVER (PARTITION BY etf_code, date_of_pull ORDER BY source_row) > $row_cap THEN 'over_cap'
            WHEN 2 * (list_count(texts[:5]) + list_count(numbers) + 2) < present + 2 THEN 'sparse'
            ELSE 'kept' END AS fate
FROM typed
