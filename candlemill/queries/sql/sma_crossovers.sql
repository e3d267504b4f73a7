SELECT ticker, date, if(sma_20 > sma_50, 'up', 'down') AS direction, close, sma_20, sma_50
FROM ({usable_silver})
WHERE sma_20 <> sma_50
QUALIFY (sma_20 > sma_50) <> lag(sma_20 > sma_50) OVER (PARTITION BY ticker ORDER BY date)
