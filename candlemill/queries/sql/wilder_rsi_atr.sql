WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, date, n, greatest(close - before, 0) AS up, greatest(before - close, 0) AS down,
           greatest(high, low, close, before) - least(high, low, close, before) AS true_range
    FROM (
        SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before
        FROM ({numbered_bars})
    )
    WHERE n > 1
),
smoothed(ticker, date, n, gain, loss, atr_14) AS (
    SELECT ticker, max(date), max(n), avg(up), avg(down), avg(true_range)
    FROM moves WHERE n <= 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT moves.ticker, moves.date, moves.n,
           (13 * gain + up) / 14, (13 * loss + down) / 14, (13 * atr_14 + true_range) / 14
    FROM smoothed JOIN moves ON moves.ticker = smoothed.ticker AND moves.n = smoothed.n + 1
)
SELECT ticker, date, if(loss = 0, 100, 100 * gain / (gain + loss)) AS wilder_rsi, atr_14
FROM smoothed
