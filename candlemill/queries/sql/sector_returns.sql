SELECT coalesce(sector_map.sector, 'Unknown') AS sector, date, count(*) AS n_tickers,
       avg(log_return) AS mean_return
FROM ({daily_returns}) LEFT JOIN sector_map USING (ticker)
GROUP BY 1, 2
