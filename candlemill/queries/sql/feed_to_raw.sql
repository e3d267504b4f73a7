SELECT date, open, high, low, close, volume, ticker, sector
FROM ({price_adjust}) JOIN ({accepted_symbols}) USING (symbol)
WHERE date >= TIMESTAMP '2022-01-01' AND date < TIMESTAMP '2024-12-31'
