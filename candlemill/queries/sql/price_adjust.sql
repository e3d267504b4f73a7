SELECT symbol, date, open, high, low, close, volume FROM ({flat_feed}) WHERE adj_close IS NULL
UNION ALL
SELECT symbol, date, open * factor, high * factor, low * factor, adj_close, volume
FROM (SELECT *, adj_close / nullif(close, 0) AS factor FROM ({flat_feed}))
WHERE adj_close IS NOT NULL
