WITH closes AS ({month_end_closes}),
scored AS (
    SELECT now.ticker, now.month_start, now.close / before.close AS momentum,
           ln(later.close / now.close) AS next_return
    FROM closes AS now
    JOIN closes AS before
      ON before.ticker = now.ticker AND before.month_start + INTERVAL 6 MONTH = now.month_start
    LEFT JOIN closes AS later
      ON later.ticker = now.ticker AND later.month_start = now.month_start + INTERVAL 1 MONTH
)
SELECT month_start, CAST(5 * number // n + 1 AS INT) AS quintile, count(*) AS n_tickers,
       avg(momentum) AS mean_momentum, count(next_return) AS n_next,
       avg(next_return) AS mean_next_return
FROM (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, ticker) - 1 AS number,
           count(*) OVER (PARTITION BY month_start) AS n
    FROM scored
)
GROUP BY ALL
