SELECT etf_code, date_of_pull, count(*) AS num_records,
       count(*) FILTER (fate = 'no_weight_column') AS no_weight_column,
       count(*) FILTER (fate = 'zero_weight') AS zero_weight,
       count(*) FILTER (fate = 'over_cap') AS over_cap,
       count(*) FILTER (fate = 'sparse') AS sparse,
       count(*) FILTER (fate = 'kept') AS kept,
       coalesce(sum(numbers[1]) FILTER (fate = 'over_cap'), 0) AS weight_over_cap
FROM ${archived_record_fates} GROUP BY ALL
