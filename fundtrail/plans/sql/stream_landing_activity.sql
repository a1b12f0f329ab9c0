SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, count(*) AS num_files,
       count(*) - count(body) AS failed_downloads,
       count(*) FILTER (date_of_pull < make_timestamp(epoch_us(landed_at))::DATE) AS late_files,
       coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM holdings_files) GROUP BY ALL
