WITH bars AS ({usable_bars}),
worst AS (
    SELECT *, 1 - close / peak AS depth
    FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM bars)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY depth DESC, date) = 1
)
SELECT ticker, depth AS max_drawdown,
       min(bars.date) FILTER (depth > 0 AND bars.close = peak) AS peak_date,
       min(worst.date) FILTER (depth > 0) AS trough_date,
       min(bars.date) FILTER (depth > 0 AND bars.date > worst.date AND bars.close >= peak)
           AS recovery_date
FROM worst JOIN bars USING (ticker)
GROUP BY ticker, depth
