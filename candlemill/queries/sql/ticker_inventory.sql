SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM ({normalized_bars})
GROUP BY ticker
