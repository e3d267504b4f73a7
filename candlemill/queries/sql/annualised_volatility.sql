SELECT ticker, date, close, volatility_30d FROM ({silver_rows})
