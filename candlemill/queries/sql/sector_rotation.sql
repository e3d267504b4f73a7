WITH closes AS ({month_end_closes}),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY median_return DESC, sector)
                   AS INT) AS sector_rank
    FROM (
        SELECT coalesce(sector, 'Unknown') AS sector, now.month_start, count(*) AS n_tickers,
               median(now.close / before.close - 1) AS median_return
        FROM closes AS now
        JOIN closes AS before
          ON before.ticker = now.ticker AND before.month_start + INTERVAL 1 MONTH = now.month_start
        LEFT JOIN sector_map ON sector_map.ticker = now.ticker
        GROUP BY 1, 2
    )
)
SELECT now.*, before.sector_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS before
  ON before.sector = now.sector AND before.month_start + INTERVAL 1 MONTH = now.month_start
