-- One row: the missing tokens, the two notations of numbers, and the known headers in stored order.
SELECT list(token) AS missing,
       ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *' AS plain_number,
       ' *[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)? *' AS grouped_number,
       ['Ticker', 'Name', 'Location', 'Sector', 'Maturity', 'Weight (%)', 'YTM (%)',
        'Market Value', 'Notional Value', 'Shares', 'Price'] AS known
FROM ${missing_tokens}
