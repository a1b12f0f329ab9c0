-- The store after a backfill.
SELECT *, false AS is_new FROM holdings
UNION ALL BY NAME
SELECT *, true AS is_new FROM ${ingest_incremental}
