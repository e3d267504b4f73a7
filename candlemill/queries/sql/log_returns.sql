SELECT ticker, date, close, log_return FROM ({silver_rows})
