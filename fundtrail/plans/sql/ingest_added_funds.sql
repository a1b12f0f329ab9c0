WITH first_run AS ${ingest_backfill}, registry AS ${upsert_fund_registry}, stored AS (
    SELECT etf_code, date_of_pull FROM holdings
    UNION SELECT etf_code, date_of_pull FROM first_run WHERE status = 'success'
), second_run AS (
    WITH funds AS (SELECT * FROM registry), holdings AS (SELECT * FROM stored) SELECT * FROM ${ingest_backfill}
)
SELECT s.etf_code, s.date_of_pull, file_id, f.reason AS earlier_reason, s.num_rows
FROM second_run s JOIN first_run f USING (file_id) WHERE s.status = 'success'
