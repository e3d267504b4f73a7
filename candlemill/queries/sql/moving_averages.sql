SELECT ticker, date, close, sma_20, sma_50 FROM ({silver_rows})
