WITH steps AS (
    SELECT *, coalesce(lag(sma_20 > sma_50) OVER days, false) AS held,
           close / lag(close) OVER days AS growth
    FROM ({usable_silver})
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, count(*) AS n_bars, count(*) FILTER (held) AS n_held,
       count(*) FILTER (held AND NOT held_before) AS n_entries,
       coalesce(product(growth) FILTER (held), 1) AS rule_growth,
       arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM (SELECT *, lag(held) OVER (PARTITION BY ticker ORDER BY date) AS held_before FROM steps)
GROUP BY ticker
