SELECT * FROM ${top_holdings}
