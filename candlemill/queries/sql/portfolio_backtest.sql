WITH quotes AS MATERIALIZED (
    SELECT ticker, date, adjusted_close AS price,
           lag(close > sma_50) OVER (PARTITION BY ticker ORDER BY date) AS trending
    FROM ({history_readjust})
    JOIN (SELECT ticker, date, sma_50 FROM ({silver_rows})) USING (ticker, date)
    ANTI JOIN ({unit_errors}) USING (ticker, date)
),
months AS (
    SELECT trade_date, min(trade_date) OVER (PARTITION BY last_day(trade_date)) AS bought_on
    FROM trading_days
    WHERE trade_date BETWEEN (SELECT min(date) FROM quotes) AND (SELECT max(date) FROM quotes)
),
days AS (SELECT *, lag(bought_on) OVER (ORDER BY trade_date) AS held_since FROM months),
picks AS (
    SELECT ticker, date, price, 1 / count(*) OVER (PARTITION BY date) AS target
    FROM quotes
    WHERE trending AND date IN (SELECT bought_on FROM days)
),
held AS (
    SELECT trade_date AS date, picks.ticker, target * quotes.price / picks.price AS worth,
           worth / sum(worth) OVER (PARTITION BY trade_date) AS weight
    FROM days
    JOIN picks ON picks.date = held_since
    ASOF JOIN quotes ON quotes.ticker = picks.ticker AND quotes.date <= trade_date
),
totals AS (
    SELECT date AS trade_date, sum(worth) AS worth,
           sum(abs(coalesce(target, 0) - coalesce(weight, 0))) AS traded
    FROM held FULL JOIN picks USING (ticker, date)
    GROUP BY ALL
),
steps AS (
    SELECT trade_date, bought_on, trade_date = bought_on AS trades, coalesce(worth, 1) AS growth,
           if(trades, coalesce(traded, 0), 0) AS turnover
    FROM days LEFT JOIN totals USING (trade_date)
)
SELECT trade_date,
       product(if(trades, growth * (1 - 0.001 * turnover), 1)) OVER (ORDER BY trade_date)
           * if(trades, 1, growth) AS value,
       turnover, (SELECT count(*) FROM picks WHERE date = bought_on) AS n_holdings
FROM steps
