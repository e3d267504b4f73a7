SELECT symbol, date, open, high, low, close, adj_close, volume FROM feed_bars WHERE bar IS NULL
UNION ALL
SELECT symbol, date, bar.open, bar.high, bar.low, bar.close, bar.adj_close, bar.volume
FROM feed_bars
WHERE bar IS NOT NULL
