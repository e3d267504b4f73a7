WITH moves AS ({daily_returns}),
centres AS (
    SELECT ticker, median(log_return) AS m FROM moves GROUP BY ticker HAVING count(*) >= 30
),
spreads AS (
    SELECT ticker, m, median(abs(log_return - m)) AS d
    FROM moves JOIN centres USING (ticker)
    GROUP BY ALL
)
SELECT ticker, date, close, log_return, (log_return - m) / d AS score
FROM moves JOIN spreads USING (ticker)
WHERE d > 0 AND abs(score) > 10
