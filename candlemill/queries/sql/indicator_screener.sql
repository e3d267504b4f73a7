SELECT ticker, date, close, rsi_14, volatility_30d,
       CASE WHEN sma_20 > sma_50 THEN 'up' WHEN sma_20 < sma_50 THEN 'down'
            ELSE 'flat' END AS trend,
       CASE WHEN rsi_14 >= 70 THEN 'overbought' WHEN rsi_14 <= 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_zone,
       (close - bb_lower) / nullif(bb_width, 0) AS band_position
FROM ({usable_silver})
QUALIFY date = max(date) OVER (PARTITION BY ticker)
