SELECT ticker, date, close, bb_upper, bb_lower, bb_width FROM ({silver_rows})
