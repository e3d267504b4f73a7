SELECT date, open, high, low, close, volume, ticker, sector FROM raw_bars
UNION ALL
SELECT date, open, high, low, close, volume, ticker, sector FROM bar_updates
