WITH moves AS (
    SELECT *, CASE WHEN close > before THEN close - before ELSE 0 END AS gain,
           CASE WHEN close < before THEN before - close ELSE 0 END AS loss
    FROM (
        SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before
        FROM ({usable_bars})
    )
),
frames AS (
    SELECT *, avg(close) OVER (series ROWS 199 PRECEDING) AS sma_200,
           avg(close) OVER (series ROWS 9 PRECEDING) AS sma_10,
           stddev_samp(close) OVER (series ROWS 9 PRECEDING) AS stddev_10,
           avg(gain) OVER (series ROWS 6 PRECEDING) AS avg_gain,
           avg(loss) OVER (series ROWS 6 PRECEDING) AS avg_loss,
           stddev_samp(ln(close / before)) OVER (series ROWS 89 PRECEDING) AS deviation
    FROM moves
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, sma_200, stddev_10, sma_10 + 1.5 * stddev_10 AS band_upper,
       sma_10 - 1.5 * stddev_10 AS band_lower, gain, loss, avg_gain, avg_loss,
       CASE WHEN avg_loss = 0 THEN 100 ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi_7,
       deviation * sqrt(252) AS volatility_90d
FROM frames
