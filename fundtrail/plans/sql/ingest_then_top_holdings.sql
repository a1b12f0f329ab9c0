WITH store AS ${backfilled_holdings}
SELECT * FROM (WITH holdings AS (SELECT * FROM store) SELECT * FROM ${top_holdings})
