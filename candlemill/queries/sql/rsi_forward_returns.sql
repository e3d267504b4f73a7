WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM ({usable_silver})
),
outcomes AS (
    SELECT CAST(least(floor(now.rsi_14 / 10) * 10, 90) AS INT) AS rsi_band, horizon,
           ln(later.close / now.close) AS move
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM numbered) AS now
    JOIN numbered AS later ON later.ticker = now.ticker AND later.n = now.n + horizon
)
SELECT rsi_band, horizon, count(*) AS n_returns, avg(move) AS mean_return,
       stddev_samp(move) AS stddev_return, count(*) FILTER (move > 0) / count(*) AS share_up
FROM outcomes
GROUP BY ALL
