SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY date) AS close,
       CAST(sum(volume) FILTER (volume >= 0) AS BIGINT) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({usable_bars}))
GROUP BY ALL
