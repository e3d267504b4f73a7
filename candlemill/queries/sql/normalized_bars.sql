SELECT nullif(trim(ticker, ' '), '') AS ticker, CAST(date AS DATE) AS date,
       open, high, low, close, volume, trim(sector, ' ') AS sector
FROM raw_bars
