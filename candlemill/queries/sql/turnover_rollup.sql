SELECT CASE grouping(sector, trade_year, trade_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'sector' ELSE 'all' END AS grain,
       sector, trade_year, trade_month, count(*) AS n_bars, count(DISTINCT ticker) AS n_tickers,
       CAST(sum(shares) AS BIGINT) AS volume, sum(close * shares) AS turnover
FROM (
    SELECT ticker, close, volume AS shares, coalesce(sector, 'Unknown') AS sector,
           CAST(year(date) AS INT) AS trade_year, CAST(month(date) AS INT) AS trade_month
    FROM ({usable_bars})
    WHERE volume >= 0
)
GROUP BY ROLLUP (sector, trade_year, trade_month)
HAVING count(*) > 0
