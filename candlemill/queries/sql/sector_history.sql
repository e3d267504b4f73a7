SELECT ticker, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY ticker ORDER BY min(date)) AS valid_to,
       sector, count(*) AS n_bars
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, sector ORDER BY date) AS island
    FROM ({usable_bars})
    WHERE sector NOT IN ('', 'Unknown')
)
GROUP BY ticker, sector, island
