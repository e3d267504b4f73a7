SELECT ticker, date, close, rsi_14 FROM ({silver_rows})
