WITH layers(layer) AS (VALUES ('raw'), ('bronze')),
bars AS (
    SELECT 'raw' AS source, ticker, CAST(date AS DATE) AS date FROM raw_bars
    UNION ALL
    SELECT DISTINCT 'bronze', ticker, date FROM ({normalized_bars})
)
SELECT layer, count(source) AS n_rows,
       count(DISTINCT [ticker]) FILTER (source IS NOT NULL) AS n_tickers,
       min(date) AS first_date, max(date) AS last_date
FROM layers LEFT JOIN bars ON source = layer
GROUP BY layer
