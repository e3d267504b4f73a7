SELECT ticker, date, volume, avg(volume) OVER earlier AS avg_volume, volume / avg_volume AS ratio
FROM ({usable_bars})
WHERE volume >= 0
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND avg_volume > 0 AND volume > 4 * avg_volume
