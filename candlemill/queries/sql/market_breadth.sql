SELECT date, n_tickers, n_up, n_down, n_flat,
       CAST(sum(n_up - n_down) OVER (ORDER BY date) AS BIGINT) AS advance_decline_line,
       n_above / n_tickers AS share_above_sma_50
FROM (
    SELECT date, count(*) AS n_tickers, count(*) FILTER (log_return > 0) AS n_up,
           count(*) FILTER (log_return < 0) AS n_down, count(*) FILTER (log_return = 0) AS n_flat,
           count(*) FILTER (close > sma_50) AS n_above
    FROM ({usable_silver})
    GROUP BY date
)
