SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_missing
FROM (
    SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM ({usable_bars})
)
JOIN trading_days ON trade_date > date AND trade_date < next_date
GROUP BY ticker, date
