-- The rows of the relation "bars" with their rounded indicators.
SELECT * EXCLUDE (change, ratio, move, mean_20, mean_50, deviation, gain, loss, volatility),
       round(move + 1e-9, 6) + 0e0 AS log_return,
       round(mean_20 + 1e-9, 4) + 0e0 AS sma_20,
       round(mean_50 + 1e-9, 4) + 0e0 AS sma_50,
       round(mean_20 + 2 * deviation + 1e-9, 4) + 0e0 AS bb_upper,
       round(mean_20 - 2 * deviation + 1e-9, 4) + 0e0 AS bb_lower,
       round((mean_20 + 2 * deviation) - (mean_20 - 2 * deviation) + 1e-9, 4) AS bb_width,
       round(if(loss = 0, 100, 100 - 100 / (1 + gain / loss)) + 1e-9, 2) AS rsi_14,
       round(volatility + 1e-9, 4) AS volatility_30d
FROM (
    SELECT *,
           avg(close) OVER (series ROWS 19 PRECEDING) AS mean_20,
           avg(close) OVER (series ROWS 49 PRECEDING) AS mean_50,
           stddev_samp(close) OVER (series ROWS 19 PRECEDING) AS deviation,
           avg(if(change > 0, change, 0)) OVER (series ROWS 13 PRECEDING) AS gain,
           avg(if(change < 0, -change, 0)) OVER (series ROWS 13 PRECEDING) AS loss,
           stddev_samp(move) OVER (series ROWS 29 PRECEDING) * sqrt(252) AS volatility
    FROM (
        SELECT *, CASE WHEN ratio > 0 THEN ln(ratio) END AS move
        FROM (
            SELECT *,
                   close - lag(close) OVER history AS change,
                   close / nullif(lag(close) OVER history, 0) AS ratio
            FROM bars
            WINDOW history AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
        )
    )
    WINDOW series AS (PARTITION BY ticker ORDER BY date NULLS FIRST)
)
