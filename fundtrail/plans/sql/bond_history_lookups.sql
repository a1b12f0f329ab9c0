SELECT lookup_id, id, date_of_pull, h.etf_code, h.name, h.ticker, location, weight_pct, ytm_pct, price, market_value
FROM bond_lookups s, holdings h
WHERE (coalesce(s.ticker, '') = '' OR s.ticker = h.ticker)
  AND (coalesce(s.etf_code, '') = '' OR s.etf_code = h.etf_code)
  AND (coalesce(s.name, '') = ''
       OR translate(h.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          LIKE '%' || translate(s.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
