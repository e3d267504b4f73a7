SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n_rows,
       count(DISTINCT ticker) AS n_tickers, CAST(sum(volume) AS BIGINT) AS total_volume
FROM ({dedup_keep_best})
GROUP BY ALL
