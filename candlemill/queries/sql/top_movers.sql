SELECT date, if(log_return > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (PARTITION BY date, log_return > 0
                               ORDER BY abs(log_return) DESC, ticker)
            AS INT) AS place,
       ticker, close, log_return
FROM ({usable_silver})
WHERE log_return <> 0
QUALIFY place <= 10
