SELECT ticker, CAST(sum(n) AS BIGINT) AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS rows_removed, count(*) FILTER (n > 1) AS n_repeated_days,
       count(*) FILTER (closes > 1) AS n_conflict_days, max(n) AS max_rows_per_day
FROM (
    SELECT ticker, count(*) AS n, count(DISTINCT close) AS closes
    FROM ({normalized_bars})
    GROUP BY ticker, date
)
GROUP BY ticker
