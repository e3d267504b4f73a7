WITH bars AS ({usable_bars}),
wanted AS (
    SELECT ticker, trade_date
    FROM (SELECT ticker, min(date) AS listed, max(date) AS delisted FROM bars GROUP BY ticker)
    JOIN trading_days ON trade_date BETWEEN listed AND delisted
)
SELECT wanted.ticker, trade_date, close, date AS source_date, date < trade_date AS filled
FROM wanted ASOF JOIN bars ON wanted.ticker = bars.ticker AND trade_date >= date
