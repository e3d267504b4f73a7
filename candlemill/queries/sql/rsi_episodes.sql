WITH zoned AS (
    SELECT *,
           CASE WHEN rsi_14 >= 70 THEN 'overbought' WHEN rsi_14 <= 30 THEN 'oversold' END AS zone,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
           count(*) OVER (PARTITION BY ticker) AS length
    FROM ({usable_silver})
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS n_bars,
       if(zone = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi, max(n) = length AS ongoing
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS island
    FROM zoned
    WHERE n > 14 AND zone IS NOT NULL
)
GROUP BY ticker, zone, island, length
