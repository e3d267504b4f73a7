SELECT ticker, date, close, volume
FROM ({usable_bars})
WHERE date NOT IN (SELECT trade_date FROM trading_days)
  AND date > (SELECT min(trade_date) FROM trading_days)
  AND date < (SELECT max(trade_date) FROM trading_days)
