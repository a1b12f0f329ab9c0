SELECT etf_code, date_of_pull, ticker, name, place_old, place_new FROM ${position_steps}
WHERE coalesce(place_old <= 10, false) <> coalesce(place_new <= 10, false)
