WITH RECURSIVE bars AS MATERIALIZED ({numbered_bars}),
phases(ticker, n, rising, extreme, turn) AS (
    SELECT ticker, n, true, struct_pack(date, close),
           CAST(NULL AS STRUCT(date DATE, close DOUBLE))
    FROM bars WHERE n = 1
    UNION ALL
    SELECT ticker, n, rising <> reverses,
           CASE WHEN extends OR reverses THEN struct_pack(date, close) ELSE extreme END,
           CASE WHEN reverses THEN extreme END
    FROM (
        SELECT bars.*, rising, extreme,
               if(rising, close > extreme.close, close < extreme.close) AS extends,
               if(rising, close < 0.8 * extreme.close, close > 1.2 * extreme.close) AS reverses
        FROM phases JOIN bars ON bars.ticker = phases.ticker AND bars.n = phases.n + 1
    )
)
SELECT ticker, turn.date AS date, if(rising, 'trough', 'peak') AS kind, turn.close AS close,
       extreme.date AS confirmed_date
FROM phases
WHERE turn IS NOT NULL
