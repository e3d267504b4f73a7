SELECT ticker, CAST(1 AS BIGINT) AS n_files, count(*) AS n_rows
FROM (SELECT DISTINCT ticker, date FROM ({normalized_bars}))
GROUP BY ticker
