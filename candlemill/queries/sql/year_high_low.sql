SELECT ticker, date, max(close) OVER past_year AS year_high, min(close) OVER past_year AS year_low,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM ({usable_bars})
WINDOW past_year AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAY PRECEDING),
       earlier AS (PARTITION BY ticker ORDER BY date
                   RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
