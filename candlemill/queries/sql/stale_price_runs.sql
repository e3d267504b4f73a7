SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_bars, close,
       count(*) FILTER (volume = 0) AS n_zero_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
    FROM ({usable_bars})
)
GROUP BY ticker, close, island
HAVING count(*) >= 5
