SELECT ticker, trade_year, n_returns,
       0 - moves[k] AS var_95,
       0 - list_avg(moves[1:k]) AS shortfall_95,
       volatility
FROM (
    SELECT ticker, CAST(year(date) AS INT) AS trade_year, count(*) AS n_returns,
           (count(*) + 19) // 20 AS k, list(log_return ORDER BY log_return) AS moves,
           stddev_samp(log_return) * sqrt(252) AS volatility
    FROM ({daily_returns})
    GROUP BY 1, 2
)
WHERE n_returns >= 20
