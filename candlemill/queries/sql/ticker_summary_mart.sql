SELECT ticker, last(sector ORDER BY date) AS sector, count(*) AS n_bars,
       min(date) AS first_date, max(date) AS last_date, last(close ORDER BY date) AS last_close,
       last(close ORDER BY date) / first(close ORDER BY date) - 1 AS total_return,
       min(close) AS min_close, max(close) AS max_close,
       avg(volume) FILTER (volume >= 0) AS avg_volume, avg(volatility_30d) AS avg_volatility
FROM ({usable_silver})
GROUP BY ticker
