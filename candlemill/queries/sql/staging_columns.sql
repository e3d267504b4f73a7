ticker, sector, date AS trade_date, open AS open_price, high AS high_price, low AS low_price,
close AS close_price, volume, log_return, sma_20, sma_50, bb_upper, bb_lower, bb_width, rsi_14,
volatility_30d
