SELECT *,
       rank() OVER (PARTITION BY date ORDER BY volatility_30d DESC) AS market_rank,
       rank() OVER (PARTITION BY date, sector ORDER BY volatility_30d DESC) AS sector_rank,
       cume_dist() OVER (PARTITION BY date ORDER BY volatility_30d) AS market_percentile
FROM (
    SELECT ticker, date, coalesce(sector, 'Unknown') AS sector, volatility_30d
    FROM ({usable_silver})
)
WHERE volatility_30d IS NOT NULL
