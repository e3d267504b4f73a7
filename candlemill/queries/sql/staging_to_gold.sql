WITH facts AS (
    SELECT * FROM (WITH bars AS ({bronze_upsert}) {indicators_of_bars}) WHERE {is_usable}
),
loads AS (SELECT ticker, 1 AS nth FROM ({usable_bars}) UNION SELECT ticker, 2 FROM facts),
tickers AS (
    SELECT ticker, row_number() OVER (ORDER BY min(nth), ticker) AS ticker_key
    FROM loads
    GROUP BY ticker
)
SELECT ticker_key, ticker, coalesce(sector_map.sector, 'Unknown') AS sector, date AS trade_date,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       date IN (SELECT trade_date FROM trading_days) AS is_trading_day,
       close AS close_price, volume, log_return, sma_20, sma_50, rsi_14, volatility_30d
FROM facts JOIN tickers USING (ticker) LEFT JOIN sector_map USING (ticker)
