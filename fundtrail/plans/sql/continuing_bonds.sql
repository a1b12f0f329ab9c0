-- Each snapshot with the bonds that it and its fund's previous snapshot both hold, or one row of nulls.
WITH bonds AS ${bond_rows}, calendar AS ${snapshot_calendar}, kept AS (
    SELECT c.etf_code, c.date_of_pull, o.weight_pct AS old_weight, o.price AS old_price, o.shares AS old_shares,
           n.price, n.shares
    FROM calendar c JOIN bonds n USING (etf_code, date_of_pull)
    JOIN bonds o ON o.etf_code = c.etf_code AND o.date_of_pull = c.previous_date
                AND o.ticker = n.ticker AND o.name = n.name
)
SELECT * FROM calendar LEFT JOIN kept USING (etf_code, date_of_pull)
