SELECT *
FROM (
    SELECT *, unnest([close / 100, close * 100]) AS likely_close
    FROM (
        SELECT ticker, date, close, lag(close) OVER days AS previous_close,
               lead(close) OVER days AS next_close
        FROM ({dedup_keep_best})
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0
        WINDOW days AS (PARTITION BY ticker ORDER BY date)
    )
)
WHERE likely_close > previous_close / 2 AND likely_close < previous_close * 2
  AND likely_close > next_close / 2 AND likely_close < next_close * 2
