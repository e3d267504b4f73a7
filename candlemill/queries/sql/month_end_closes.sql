SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month_start, arg_max(close, date) AS close
FROM ({usable_bars})
GROUP BY ALL
