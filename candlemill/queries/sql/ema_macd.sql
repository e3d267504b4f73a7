WITH RECURSIVE bars AS MATERIALIZED ({numbered_bars}),
averages(ticker, date, n, ema_12, ema_26, macd_signal) AS (
    SELECT ticker, date, n, close, close, 0e0 FROM bars WHERE n = 1
    UNION ALL
    SELECT bars.ticker, bars.date, bars.n,
           ema_12 + 2 / 13 * (close - ema_12) AS fast,
           ema_26 + 2 / 27 * (close - ema_26) AS slow,
           macd_signal + 2 / 10 * (fast - slow - macd_signal)
    FROM averages JOIN bars ON bars.ticker = averages.ticker AND bars.n = averages.n + 1
)
SELECT ticker, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM averages
