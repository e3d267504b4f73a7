SELECT *, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS log_return
FROM ({usable_bars})
QUALIFY log_return IS NOT NULL
